-- Daily totals per run (each run staged on its own); each date keeps its last run's row.
SELECT trip_date, total_trips, active_taxis, total_revenue, total_fare, total_tips, total_tolls, total_extras,
       total_trip_miles, total_trip_seconds, outlier_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_date ORDER BY run_id DESC) AS latest
    FROM (
        SELECT run_id, trip_date,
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
        FROM (
            SELECT run_id,
                   CAST(trip_start_timestamp AS DATE) AS trip_date, trip_id, taxi_id, trip_total, fare, tips, tolls,
                   extras, trip_miles, trip_seconds,
                   CASE WHEN trip_seconds > 10800 OR trip_miles > 100 OR fare < 0
                             OR trip_end_timestamp < trip_start_timestamp THEN 1 ELSE 0 END AS is_outlier
            FROM (
                SELECT *, row_number() OVER (PARTITION BY run_id, trip_id ORDER BY page, pos) AS feed_rank
                FROM parsed
            ) r
            WHERE feed_rank = 1
        ) s
        WHERE trip_date IS NOT NULL
        GROUP BY run_id, trip_date
        HAVING count(*) FILTER (WHERE is_outlier = 0) > 0
    ) per_run
) ranked
WHERE latest = 1
