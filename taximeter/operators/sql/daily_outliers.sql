-- Outliers per trip date over all staged rows.
SELECT trip_date, CAST(sum(is_outlier) AS BIGINT) AS outlier_count
FROM staged
WHERE trip_date IS NOT NULL
GROUP BY trip_date
