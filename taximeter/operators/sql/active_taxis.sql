-- Distinct taxis over the period, outliers included.
SELECT count(DISTINCT taxi_id) AS active_taxis FROM staged
