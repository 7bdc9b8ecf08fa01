-- Pearson correlation of daily revenue with each driver.
SELECT driver, CASE WHEN isnan(r) THEN NULL ELSE r END AS correlation, n_days
FROM (
    SELECT 'total_trips' AS driver, corr(CAST(total_trips AS DOUBLE), CAST(total_revenue AS DOUBLE)) AS r, count(*) AS n_days FROM daily_kpis
    UNION ALL SELECT 'active_taxis', corr(CAST(active_taxis AS DOUBLE), CAST(total_revenue AS DOUBLE)), count(*) FROM daily_kpis
    UNION ALL SELECT 'total_trip_miles', corr(total_trip_miles, CAST(total_revenue AS DOUBLE)), count(*) FROM daily_kpis
    UNION ALL SELECT 'total_trip_seconds', corr(CAST(total_trip_seconds AS DOUBLE), CAST(total_revenue AS DOUBLE)), count(*) FROM daily_kpis
) d
