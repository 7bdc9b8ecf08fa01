-- Staged trips with a value more than 1.5 quartile distances outside the quartiles.
SELECT trip_id, unusual_seconds, unusual_miles, unusual_fare, is_outlier
FROM (
    SELECT trip_id, is_outlier,
           coalesce(trip_seconds < s1 - 1.5 * (s3 - s1) - 0.000001 OR trip_seconds > s3 + 1.5 * (s3 - s1) + 0.000001, false) AS unusual_seconds,
           coalesce(trip_miles < m1 - 1.5 * (m3 - m1) - 0.000001 OR trip_miles > m3 + 1.5 * (m3 - m1) + 0.000001, false) AS unusual_miles,
           coalesce(fare < f1 - 1.5 * (f3 - f1) - 0.000001 OR fare > f3 + 1.5 * (f3 - f1) + 0.000001, false) AS unusual_fare
    FROM staged, (
        SELECT quantile_disc(trip_seconds, 0.25) AS s1, quantile_disc(trip_seconds, 0.75) AS s3,
               quantile_disc(trip_miles, 0.25) AS m1, quantile_disc(trip_miles, 0.75) AS m3,
               quantile_disc(CAST(fare AS DOUBLE), 0.25) AS f1, quantile_disc(CAST(fare AS DOUBLE), 0.75) AS f3
        FROM staged
    ) quartiles
) judged
WHERE unusual_seconds OR unusual_miles OR unusual_fare
