-- Totals of clean trips per date, payment type and company, compared exactly.
SELECT
    trip_date, payment_type, company,
    count(trip_id) AS total_trips,
    CAST(coalesce(sum(trip_total), 0) AS DECIMAL(20,2)) AS total_revenue,
    CAST(coalesce(sum(tips), 0) AS DECIMAL(20,2)) AS total_tips,
    CAST(coalesce(sum(fare), 0) AS DECIMAL(20,2)) AS total_fare
FROM staged
WHERE is_outlier = 0 AND trip_date IS NOT NULL AND payment_type IS NOT NULL AND company IS NOT NULL
GROUP BY trip_date, payment_type, company
