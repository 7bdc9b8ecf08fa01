-- Earliest and latest start against the first run's window.
SELECT CAST(w.window_start AS DATE) AS expected_start, CAST(w.window_end AS DATE) AS expected_end,
       CAST(min(s.trip_start_timestamp) AS DATE) AS actual_start, CAST(max(s.trip_start_timestamp) AS DATE) AS actual_end,
       coalesce(min(s.trip_start_timestamp) >= w.window_start AND max(s.trip_start_timestamp) <= w.window_end, false) AS passed
FROM staged s, (SELECT window_start, window_end FROM fetch_runs WHERE run_id = 1) w
GROUP BY w.window_start, w.window_end
