-- Incoming trips whose id is already stored, and whether all 19 values agree.
SELECT a.trip_id, a.trip_start_timestamp AS stored_start, b.trip_start_timestamp AS incoming_start,
       a.fare AS stored_fare, b.fare AS incoming_fare,
       a.trip_id IS NOT DISTINCT FROM b.trip_id AND a.taxi_id IS NOT DISTINCT FROM b.taxi_id AND a.trip_start_timestamp IS NOT DISTINCT FROM b.trip_start_timestamp AND a.trip_end_timestamp IS NOT DISTINCT FROM b.trip_end_timestamp AND a.trip_seconds IS NOT DISTINCT FROM b.trip_seconds AND a.trip_miles IS NOT DISTINCT FROM b.trip_miles AND a.pickup_community_area IS NOT DISTINCT FROM b.pickup_community_area AND a.dropoff_community_area IS NOT DISTINCT FROM b.dropoff_community_area AND a.fare IS NOT DISTINCT FROM b.fare AND a.tips IS NOT DISTINCT FROM b.tips AND a.tolls IS NOT DISTINCT FROM b.tolls AND a.extras IS NOT DISTINCT FROM b.extras AND a.trip_total IS NOT DISTINCT FROM b.trip_total AND a.payment_type IS NOT DISTINCT FROM b.payment_type AND a.company IS NOT DISTINCT FROM b.company AND a.pickup_centroid_latitude IS NOT DISTINCT FROM b.pickup_centroid_latitude AND a.pickup_centroid_longitude IS NOT DISTINCT FROM b.pickup_centroid_longitude AND a.dropoff_centroid_latitude IS NOT DISTINCT FROM b.dropoff_centroid_latitude AND a.dropoff_centroid_longitude IS NOT DISTINCT FROM b.dropoff_centroid_longitude AS same_values
FROM stored_trips a JOIN staged b ON a.trip_id = b.trip_id
