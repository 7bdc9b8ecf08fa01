-- Each area pair's totals with the mean coordinates of both areas.
SELECT z.pickup_community_area, z.dropoff_community_area, z.total_trips, z.total_revenue,
       p.avg_latitude AS pickup_latitude, p.avg_longitude AS pickup_longitude,
       d.avg_latitude AS dropoff_latitude, d.avg_longitude AS dropoff_longitude
FROM zone_kpis z
LEFT JOIN zone_coords p ON p.community_area = z.pickup_community_area
LEFT JOIN zone_coords d ON d.community_area = z.dropoff_community_area
