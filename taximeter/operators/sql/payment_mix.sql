-- Each payment type's share of clean trips and revenue.
SELECT payment_type, t AS total_trips, r AS total_revenue,
       CAST(t AS DOUBLE) / nullif(CAST(sum(t) OVER () AS DOUBLE), 0) AS trip_share,
       CAST(r AS DOUBLE) / nullif(CAST(sum(r) OVER () AS DOUBLE), 0) AS revenue_share
FROM (
    SELECT payment_type, CAST(sum(total_trips) AS BIGINT) AS t, CAST(sum(total_revenue) AS DECIMAL(20,2)) AS r
    FROM payment_kpis GROUP BY payment_type
) p
