-- The fact table after the first half of April 2026 is reloaded from each trip's latest record.
WITH reloaded AS (
    SELECT * EXCLUDE (pickup_census_tract, dropoff_census_tract)
    FROM latest
    WHERE trip_start_timestamp BETWEEN TIMESTAMP '2026-04-01 00:00:00' AND TIMESTAMP '2026-04-14 23:59:59'
)
SELECT * FROM reloaded
UNION ALL
SELECT * FROM facts WHERE trip_id NOT IN (SELECT trip_id FROM reloaded)
