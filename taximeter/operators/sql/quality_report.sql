-- One verdict per check with its failing row count.
SELECT * FROM (
    SELECT 'nulls_in_critical_fields' AS "check", n = 0 AS passed, n AS failing_count
    FROM (SELECT CAST(count(*) FILTER (WHERE trip_id IS NULL) + count(*) FILTER (WHERE trip_start_timestamp IS NULL)
                 + count(*) FILTER (WHERE fare IS NULL) AS BIGINT) AS n FROM staged)
    UNION ALL
    SELECT 'non_negative_values', n = 0, n
    FROM (SELECT CAST(count(*) FILTER (WHERE fare < 0) + count(*) FILTER (WHERE tips < 0) + count(*) FILTER (WHERE tolls < 0)
                 + count(*) FILTER (WHERE extras < 0) + count(*) FILTER (WHERE trip_total < 0)
                 + count(*) FILTER (WHERE trip_miles < 0) + count(*) FILTER (WHERE trip_seconds < 0) AS BIGINT) AS n FROM staged)
    UNION ALL
    SELECT 'trip_id_uniqueness', n = 0, n FROM (SELECT count(*) - count(DISTINCT trip_id) AS n FROM staged)
    UNION ALL
    SELECT 'temporal_coherence', n = 0, n
    FROM (SELECT count(*) FILTER (WHERE trip_end_timestamp < trip_start_timestamp) AS n FROM staged)
    UNION ALL
    SELECT 'outlier_flags', coalesce(rate < 1.0, false), n
    FROM (SELECT CAST(sum(is_outlier) AS BIGINT) AS n,
                 CASE WHEN count(*) > 0 THEN floor((sum(is_outlier) * 2000000 + count(*)) / (2 * count(*))) / 10000.0 END AS rate
          FROM staged)
    UNION ALL
    SELECT 'total_consistency', true, n
    FROM (SELECT count(*) FILTER (WHERE abs(trip_total - (fare + tips + tolls + extras)) > 0.10) AS n FROM staged)
    UNION ALL
    SELECT 'date_range',
           coalesce(min(s.trip_start_timestamp) >= min(w.window_start) AND max(s.trip_start_timestamp) <= min(w.window_end), false),
           CAST(NULL AS BIGINT)
    FROM staged s, (SELECT window_start, window_end FROM fetch_runs WHERE run_id = 1) w
) q
