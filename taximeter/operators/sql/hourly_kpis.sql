-- Totals of clean trips per date and start hour.
SELECT
    trip_date,
    trip_hour,
    min(trip_weekday) AS trip_weekday,
    count(trip_id) AS total_trips,
    count(DISTINCT taxi_id) AS active_taxis,
    CAST(coalesce(sum(trip_total), 0) AS DECIMAL(20,2)) AS total_revenue,
    CAST(coalesce(sum(fare), 0) AS DECIMAL(20,2)) AS total_fare,
    CAST(coalesce(sum(tips), 0) AS DECIMAL(20,2)) AS total_tips,
    CAST(coalesce(sum(tolls), 0) AS DECIMAL(20,2)) AS total_tolls,
    CAST(coalesce(sum(extras), 0) AS DECIMAL(20,2)) AS total_extras,
    CAST(coalesce(sum(trip_seconds), 0) AS BIGINT) AS total_trip_seconds,
    coalesce(sum(trip_miles), 0.0) AS total_trip_miles
FROM staged
WHERE is_outlier = 0 AND trip_date IS NOT NULL
GROUP BY trip_date, trip_hour
