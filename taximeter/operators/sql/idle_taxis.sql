-- Taxis on duty in each hour, and those that no trip keeps occupied in it.
WITH trips AS (
    SELECT taxi_id, trip_date, trip_start_timestamp AS started, date_trunc('hour', trip_start_timestamp) AS hour,
           greatest(coalesce(trip_seconds, 0), 0) AS seconds
    FROM staged
    WHERE is_outlier = 0 AND taxi_id IS NOT NULL AND trip_start_timestamp IS NOT NULL
),
duty AS (
    SELECT taxi_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM trips GROUP BY taxi_id, trip_date
),
busy AS (
    SELECT DISTINCT taxi_id, hour + to_hours(later) AS hour
    FROM trips, (SELECT unnest(range(0, 5)) AS later) hours
    WHERE later = 0 OR hour + to_hours(later) < started + to_seconds(seconds)
)
SELECT CAST(duty.hour AS DATE) AS trip_date, CAST(hour(duty.hour) AS INTEGER) AS trip_hour,
       count(*) AS taxis_on_duty, count(*) FILTER (busy.taxi_id IS NULL) AS idle_taxis
FROM duty LEFT JOIN busy ON duty.taxi_id = busy.taxi_id AND duty.hour = busy.hour
GROUP BY duty.hour
