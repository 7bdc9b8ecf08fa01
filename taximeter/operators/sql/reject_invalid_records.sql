-- Landed records that break a validity rule, one row per record position and rule.
SELECT DISTINCT run_id, page, pos, rule, trip_id FROM (
    SELECT run_id, page, pos, 'missing_trip_id' AS rule, trip_id FROM parsed
    WHERE trip_id IS NULL OR trim(trip_id) = ''
    UNION ALL
    SELECT run_id, page, pos, 'bad_start', trip_id FROM parsed
    WHERE raw_trip_start_timestamp IS NULL OR trip_start_timestamp IS NULL
    UNION ALL
    SELECT run_id, page, pos, 'bad_number', trip_id FROM parsed
    WHERE (raw_trip_miles IS NOT NULL AND trip_miles IS NULL) OR (raw_pickup_centroid_latitude IS NOT NULL AND pickup_centroid_latitude IS NULL) OR (raw_pickup_centroid_longitude IS NOT NULL AND pickup_centroid_longitude IS NULL) OR (raw_dropoff_centroid_latitude IS NOT NULL AND dropoff_centroid_latitude IS NULL) OR (raw_dropoff_centroid_longitude IS NOT NULL AND dropoff_centroid_longitude IS NULL) OR (raw_fare IS NOT NULL AND fare IS NULL) OR (raw_tips IS NOT NULL AND tips IS NULL) OR (raw_tolls IS NOT NULL AND tolls IS NULL) OR (raw_extras IS NOT NULL AND extras IS NULL) OR (raw_trip_total IS NOT NULL AND trip_total IS NULL) OR (raw_trip_seconds IS NOT NULL AND trip_seconds IS NULL) OR (raw_pickup_community_area IS NOT NULL AND pickup_community_area IS NULL) OR (raw_dropoff_community_area IS NOT NULL AND dropoff_community_area IS NULL)
) r
