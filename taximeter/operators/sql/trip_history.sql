-- Each trip's versions: the records that differ from the one before them in any typed column.
WITH compared AS (
    SELECT trip_id, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total, payment_type, company, pickup_centroid_latitude, pickup_centroid_longitude, dropoff_centroid_latitude, dropoff_centroid_longitude, run_id, page, pos,
           row(trip_id, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total, payment_type, company, pickup_centroid_latitude, pickup_centroid_longitude, dropoff_centroid_latitude, dropoff_centroid_longitude) IS DISTINCT FROM
           lag(row(trip_id, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total, payment_type, company, pickup_centroid_latitude, pickup_centroid_longitude, dropoff_centroid_latitude, dropoff_centroid_longitude)) OVER (PARTITION BY trip_id ORDER BY run_id, page, pos) AS changed
    FROM parsed
    WHERE trip_id IS NOT NULL
)
SELECT trip_id,
       row_number() OVER (PARTITION BY trip_id ORDER BY run_id, page, pos) AS version,
       run_id AS from_run,
       lead(run_id) OVER (PARTITION BY trip_id ORDER BY run_id, page, pos) AS to_run,
       taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total, payment_type, company, pickup_centroid_latitude, pickup_centroid_longitude, dropoff_centroid_latitude, dropoff_centroid_longitude
FROM compared
WHERE changed
