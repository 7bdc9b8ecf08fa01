-- Per taxi and date, clean trips.
SELECT taxi_id, trip_date, count(*) AS trips,
       CAST(coalesce(sum(trip_total), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(sum(trip_seconds), 0) AS BIGINT) AS seconds,
       min(trip_start_timestamp) AS first_start, max(trip_start_timestamp) AS last_start
FROM staged
WHERE is_outlier = 0 AND taxi_id IS NOT NULL AND trip_date IS NOT NULL
GROUP BY taxi_id, trip_date
