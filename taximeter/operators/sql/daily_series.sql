-- Daily revenue, mean fare and taxis of clean trips.
SELECT trip_date, CAST(coalesce(sum(trip_total), 0) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(fare) AS DOUBLE) / nullif(count(fare), 0) AS avg_fare,
       count(DISTINCT taxi_id) AS active_taxis
FROM staged WHERE is_outlier = 0 AND trip_date IS NOT NULL
GROUP BY trip_date
