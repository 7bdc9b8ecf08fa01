-- Clean revenue per pickup area, -1 included.
SELECT pickup_community_area, CAST(sum(total_revenue) AS DECIMAL(20,2)) AS total_revenue
FROM zone_kpis GROUP BY pickup_community_area
