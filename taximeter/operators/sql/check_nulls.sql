-- Nulls in the critical fields.
SELECT field, null_count, null_count = 0 AS passed FROM (
    SELECT 'trip_id' AS field, count(*) FILTER (WHERE trip_id IS NULL) AS null_count FROM staged
    UNION ALL SELECT 'trip_start_timestamp', count(*) FILTER (WHERE trip_start_timestamp IS NULL) FROM staged
    UNION ALL SELECT 'fare', count(*) FILTER (WHERE fare IS NULL) FROM staged
) n
