-- Mean centroid of each area over every located trip end, outliers included.
SELECT community_area, avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude
FROM (
    SELECT pickup_community_area AS community_area, pickup_centroid_latitude AS latitude,
           pickup_centroid_longitude AS longitude
    FROM staged
    UNION ALL
    SELECT dropoff_community_area, dropoff_centroid_latitude, dropoff_centroid_longitude
    FROM staged
) ends
WHERE community_area IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY community_area
