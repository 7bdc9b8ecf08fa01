-- Staging rows before derivation: the first typed record of each trip_id by
-- run_id, page, pos (NULL ids form one key).
SELECT trip_id, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total, payment_type, company, pickup_centroid_latitude, pickup_centroid_longitude, dropoff_centroid_latitude, dropoff_centroid_longitude, pickup_census_tract, dropoff_census_tract
FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY run_id, page, pos) AS feed_rank
    FROM parsed
) ranked
WHERE feed_rank = 1
