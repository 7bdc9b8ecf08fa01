-- Staging rows with the derived columns, in staging column order.
SELECT
    trip_id, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles,
    pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total,
    payment_type, company,
    pickup_centroid_latitude, pickup_centroid_longitude, dropoff_centroid_latitude, dropoff_centroid_longitude,
    CAST(trip_start_timestamp AS DATE) AS trip_date,
    CAST(hour(trip_start_timestamp) AS INTEGER) AS trip_hour,
    CAST(isodow(trip_start_timestamp) - 1 AS INTEGER) AS trip_weekday,
    CASE WHEN trip_miles > 0 THEN floor(CAST(trip_total AS DOUBLE) / trip_miles * 10000 + 0.5) / 10000 END AS revenue_per_mile,
    CASE WHEN fare > 0 THEN floor(CAST(tips AS DOUBLE) / CAST(fare AS DOUBLE) * 10000 + 0.5) / 10000 END AS tip_rate,
    CASE WHEN trip_seconds > 10800 OR trip_miles > 100 OR fare < 0 OR trip_end_timestamp < trip_start_timestamp
         THEN 1 ELSE 0 END AS is_outlier,
    pickup_census_tract, dropoff_census_tract
FROM typed
