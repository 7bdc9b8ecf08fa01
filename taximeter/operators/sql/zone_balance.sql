-- Dropoffs minus pickups per area.
SELECT community_area, pickups, dropoffs, dropoffs - pickups AS net,
       CASE WHEN dropoffs > pickups THEN 'receiver' WHEN dropoffs < pickups THEN 'generator' ELSE 'balanced' END AS role
FROM (
    SELECT community_area,
           CAST(coalesce(sum(total_trips) FILTER (WHERE side = 'pickup'), 0) AS BIGINT) AS pickups,
           CAST(coalesce(sum(total_trips) FILTER (WHERE side = 'dropoff'), 0) AS BIGINT) AS dropoffs
    FROM (
        SELECT 'pickup' AS side, pickup_community_area AS community_area, total_trips FROM zone_kpis
        UNION ALL
        SELECT 'dropoff', dropoff_community_area, total_trips FROM zone_kpis
    ) s
    GROUP BY community_area
) a
