-- Outliers as a percentage of all staged rows.
SELECT 100.0 * sum(is_outlier) / nullif(count(*), 0) AS outlier_rate FROM staged
