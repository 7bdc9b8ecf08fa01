-- Totals of clean trips per pickup and dropoff area pair; a missing area is -1.
SELECT
    coalesce(pickup_community_area, -1) AS pickup_community_area,
    coalesce(dropoff_community_area, -1) AS dropoff_community_area,
    count(trip_id) AS total_trips,
    count(DISTINCT taxi_id) AS active_taxis,
    CAST(coalesce(sum(trip_total), 0) AS DECIMAL(20,2)) AS total_revenue,
    CAST(coalesce(sum(fare), 0) AS DECIMAL(20,2)) AS total_fare,
    coalesce(sum(trip_miles), 0.0) AS total_trip_miles
FROM staged
WHERE is_outlier = 0
GROUP BY 1, 2
