-- Negative values in money, distance and duration.
SELECT field, negative_count, negative_count = 0 AS passed FROM (
    SELECT 'fare' AS field, count(*) FILTER (WHERE fare < 0) AS negative_count FROM staged
    UNION ALL SELECT 'tips', count(*) FILTER (WHERE tips < 0) FROM staged
    UNION ALL SELECT 'tolls', count(*) FILTER (WHERE tolls < 0) FROM staged
    UNION ALL SELECT 'extras', count(*) FILTER (WHERE extras < 0) FROM staged
    UNION ALL SELECT 'trip_total', count(*) FILTER (WHERE trip_total < 0) FROM staged
    UNION ALL SELECT 'trip_miles', count(*) FILTER (WHERE trip_miles < 0) FROM staged
    UNION ALL SELECT 'trip_seconds', count(*) FILTER (WHERE trip_seconds < 0) FROM staged
) n
