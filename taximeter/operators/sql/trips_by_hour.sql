-- Clean trips per start hour over all dates.
SELECT trip_hour, CAST(sum(total_trips) AS BIGINT) AS total_trips FROM hourly_kpis GROUP BY trip_hour
