-- Daily against summed hourly trips and revenue, per date.
SELECT coalesce(d.trip_date, h.trip_date) AS trip_date,
       d.total_trips AS daily_trips, h.hourly_trips,
       d.total_revenue AS daily_revenue, h.hourly_revenue,
       coalesce(d.total_trips = h.hourly_trips AND d.total_revenue = h.hourly_revenue, false) AS agrees
FROM daily_kpis d
FULL OUTER JOIN (
    SELECT trip_date, CAST(sum(total_trips) AS BIGINT) AS hourly_trips,
           CAST(sum(total_revenue) AS DECIMAL(20,2)) AS hourly_revenue
    FROM hourly_kpis GROUP BY trip_date
) h ON d.trip_date = h.trip_date
