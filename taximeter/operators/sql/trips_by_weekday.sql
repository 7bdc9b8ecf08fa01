-- Clean trips per weekday, Monday 0.
SELECT trip_weekday, CAST(sum(total_trips) AS BIGINT) AS total_trips FROM hourly_kpis GROUP BY trip_weekday
