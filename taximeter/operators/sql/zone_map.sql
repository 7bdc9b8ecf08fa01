-- Trips and revenue per side and area, with mean coordinates.
SELECT s.side, s.community_area, s.total_trips, s.total_revenue,
       c.avg_latitude AS latitude, c.avg_longitude AS longitude
FROM (
    SELECT side, community_area, CAST(sum(total_trips) AS BIGINT) AS total_trips,
           CAST(sum(total_revenue) AS DECIMAL(20,2)) AS total_revenue
    FROM (
        SELECT 'pickup' AS side, pickup_community_area AS community_area, total_trips, total_revenue FROM zone_kpis
        UNION ALL
        SELECT 'dropoff', dropoff_community_area, total_trips, total_revenue FROM zone_kpis
    ) u
    GROUP BY side, community_area
) s
LEFT JOIN zone_coords c ON c.community_area = s.community_area
