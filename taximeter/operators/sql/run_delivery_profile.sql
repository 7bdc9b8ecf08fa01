-- Per fetch run: records, new and re-sent trips, and the largest lag in whole days.
SELECT r.run_id,
       CAST(coalesce(c.records, 0) AS BIGINT) AS records,
       CAST(coalesce(t.new_trips, 0) AS BIGINT) AS new_trips,
       CAST(coalesce(t.resent_trips, 0) AS BIGINT) AS resent_trips,
       CAST(floor(date_diff('second', c.earliest, r.started_at) / 86400.0) AS INTEGER) AS max_lag_days
FROM fetch_runs r
LEFT JOIN (SELECT run_id, count(*) AS records, min(trip_start_timestamp) AS earliest FROM parsed GROUP BY run_id) c
    ON c.run_id = r.run_id
LEFT JOIN (
    SELECT run_id, count(*) FILTER (WHERE run_id = first_run) AS new_trips,
           count(*) FILTER (WHERE run_id > first_run) AS resent_trips
    FROM (SELECT trip_id, run_id, min(run_id) OVER (PARTITION BY trip_id) AS first_run
          FROM (SELECT DISTINCT trip_id, run_id FROM trip_records WHERE trip_id IS NOT NULL) p) f
    GROUP BY run_id
) t ON t.run_id = r.run_id
