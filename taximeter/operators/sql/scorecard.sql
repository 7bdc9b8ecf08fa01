-- Headline figures of clean trips.
SELECT CAST(coalesce(sum(trip_total), 0) AS DECIMAL(20,2)) AS total_revenue,
       count(trip_id) AS total_trips,
       count(DISTINCT taxi_id) AS active_taxis,
       CAST(coalesce(sum(trip_seconds), 0) AS BIGINT) AS total_trip_seconds,
       CAST(coalesce(sum(tips), 0) AS DECIMAL(20,2)) AS total_tips
FROM staged WHERE is_outlier = 0
