-- Moves without a passenger between neighbouring trips of a taxi's day.
WITH pairs AS (
    SELECT coalesce(dropoff_community_area, -1) AS from_area,
           trip_end_timestamp AS ended,
           lead(coalesce(pickup_community_area, -1)) OVER day AS to_area,
           lead(trip_start_timestamp) OVER day AS next_start
    FROM staged
    WHERE is_outlier = 0 AND taxi_id IS NOT NULL AND trip_start_timestamp IS NOT NULL AND trip_end_timestamp IS NOT NULL
    WINDOW day AS (PARTITION BY taxi_id, trip_date ORDER BY trip_start_timestamp, trip_end_timestamp, trip_id NULLS FIRST)
)
SELECT from_area, to_area, count(*) AS moves, avg(epoch(next_start) - epoch(ended)) / 60 AS mean_minutes
FROM pairs
WHERE next_start >= ended
GROUP BY from_area, to_area
