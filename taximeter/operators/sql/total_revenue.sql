-- Revenue of clean trips.
SELECT CAST(coalesce(sum(trip_total), 0) AS DECIMAL(20,2)) AS total_revenue FROM staged WHERE is_outlier = 0
