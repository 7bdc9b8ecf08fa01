-- Stored trips, plus staged trips with a new non-null id.
SELECT * FROM stored_facts
UNION ALL
SELECT * EXCLUDE (pickup_census_tract, dropoff_census_tract)
FROM staged
WHERE trip_id IS NOT NULL AND trip_id NOT IN (SELECT trip_id FROM stored_trips)
