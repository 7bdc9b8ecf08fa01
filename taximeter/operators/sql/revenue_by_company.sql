-- Clean revenue per company as spelled.
SELECT company, CAST(sum(total_revenue) AS DECIMAL(20,2)) AS total_revenue FROM payment_kpis GROUP BY company
