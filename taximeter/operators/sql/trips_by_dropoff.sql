-- Clean trips per dropoff area, -1 included.
SELECT dropoff_community_area, CAST(sum(total_trips) AS BIGINT) AS total_trips
FROM zone_kpis GROUP BY dropoff_community_area
