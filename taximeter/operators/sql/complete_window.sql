-- The latest complete date (at least half the median daily rows) and the 60 days ending on it.
WITH daily AS (
    SELECT trip_date, count(*) AS n FROM staged WHERE trip_date IS NOT NULL GROUP BY trip_date
),
bounds AS (
    SELECT CAST(CASE WHEN dropped THEN latest - 1 ELSE latest END AS DATE) AS window_end, dropped AS latest_dropped
    FROM (
        SELECT max(trip_date) AS latest, coalesce(arg_max(n, trip_date) < median(n) / 2.0, false) AS dropped
        FROM daily
    ) m
)
SELECT CAST(window_end - 59 AS DATE) AS window_start, window_end,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM daily
        WHERE trip_date BETWEEN bounds.window_end - 59 AND bounds.window_end) AS trips,
       latest_dropped
FROM bounds
