-- Within each company, each payment type's share of clean trips.
SELECT company, payment_type, t AS total_trips,
       CAST(t AS DOUBLE) / nullif(CAST(sum(t) OVER (PARTITION BY company) AS DOUBLE), 0) AS share
FROM (SELECT company, payment_type, CAST(sum(total_trips) AS BIGINT) AS t FROM payment_kpis GROUP BY 1, 2) p
