-- Dates below 80% of the mean revenue of the rows one to seven days before.
SELECT d.trip_date, any_value(d.total_revenue) AS total_revenue,
       CAST(sum(p.total_revenue) AS DOUBLE) / count(*) AS moving_average,
       100 * (CAST(any_value(d.total_revenue) AS DOUBLE) * count(*) / CAST(sum(p.total_revenue) AS DOUBLE) - 1) AS change_pct
FROM daily_kpis d
JOIN daily_kpis p ON p.trip_date BETWEEN d.trip_date - 7 AND d.trip_date - 1
GROUP BY d.trip_date
HAVING sum(p.total_revenue) > 0 AND any_value(d.total_revenue) * count(*) * 10 < sum(p.total_revenue) * 8
