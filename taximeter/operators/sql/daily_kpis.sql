-- Daily totals of clean trips, with each date's outlier count over all rows.
SELECT
    trip_date,
    count(trip_id) FILTER (WHERE is_outlier = 0) AS total_trips,
    count(DISTINCT taxi_id) FILTER (WHERE is_outlier = 0) AS active_taxis,
    CAST(coalesce(sum(trip_total) FILTER (WHERE is_outlier = 0), 0) AS DECIMAL(20,2)) AS total_revenue,
    CAST(coalesce(sum(fare) FILTER (WHERE is_outlier = 0), 0) AS DECIMAL(20,2)) AS total_fare,
    CAST(coalesce(sum(tips) FILTER (WHERE is_outlier = 0), 0) AS DECIMAL(20,2)) AS total_tips,
    CAST(coalesce(sum(tolls) FILTER (WHERE is_outlier = 0), 0) AS DECIMAL(20,2)) AS total_tolls,
    CAST(coalesce(sum(extras) FILTER (WHERE is_outlier = 0), 0) AS DECIMAL(20,2)) AS total_extras,
    coalesce(sum(trip_miles) FILTER (WHERE is_outlier = 0), 0.0) AS total_trip_miles,
    CAST(coalesce(sum(trip_seconds) FILTER (WHERE is_outlier = 0), 0) AS BIGINT) AS total_trip_seconds,
    CAST(sum(is_outlier) AS BIGINT) AS outlier_count
FROM staged
WHERE trip_date IS NOT NULL
GROUP BY trip_date
HAVING count(*) FILTER (WHERE is_outlier = 0) > 0
