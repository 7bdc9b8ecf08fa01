-- Share of all clean trips per start hour and weekday.
SELECT trip_hour,
       coalesce(sum(total_trips) FILTER (WHERE trip_weekday = 0), 0) / g AS weekday_0,
       coalesce(sum(total_trips) FILTER (WHERE trip_weekday = 1), 0) / g AS weekday_1,
       coalesce(sum(total_trips) FILTER (WHERE trip_weekday = 2), 0) / g AS weekday_2,
       coalesce(sum(total_trips) FILTER (WHERE trip_weekday = 3), 0) / g AS weekday_3,
       coalesce(sum(total_trips) FILTER (WHERE trip_weekday = 4), 0) / g AS weekday_4,
       coalesce(sum(total_trips) FILTER (WHERE trip_weekday = 5), 0) / g AS weekday_5,
       coalesce(sum(total_trips) FILTER (WHERE trip_weekday = 6), 0) / g AS weekday_6
FROM hourly_kpis, (SELECT CAST(sum(total_trips) AS DOUBLE) AS g FROM hourly_kpis) total
GROUP BY trip_hour, g
