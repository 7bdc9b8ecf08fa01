-- Trips whose typed records are not all equal, with the first and last fare.
SELECT trip_id, copies, first_run, last_run, first_fare, last_fare FROM (
    SELECT trip_id, count(*) AS copies, count(DISTINCT (trip_id, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total, payment_type, company, pickup_centroid_latitude, pickup_centroid_longitude, dropoff_centroid_latitude, dropoff_centroid_longitude)) AS variants,
           arg_min_null(run_id, (run_id, page, pos)) AS first_run, arg_max_null(run_id, (run_id, page, pos)) AS last_run,
           arg_min_null(fare, (run_id, page, pos)) AS first_fare, arg_max_null(fare, (run_id, page, pos)) AS last_fare
    FROM parsed WHERE trip_id IS NOT NULL GROUP BY trip_id
) t
WHERE variants > 1
