-- The last typed record of each trip with an id, by run_id, page, pos.
SELECT trip_id, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total, payment_type, company, pickup_centroid_latitude, pickup_centroid_longitude, dropoff_centroid_latitude, dropoff_centroid_longitude, pickup_census_tract, dropoff_census_tract
FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY run_id DESC, page DESC, pos DESC) AS feed_rank
    FROM parsed WHERE trip_id IS NOT NULL
) ranked
WHERE feed_rank = 1
