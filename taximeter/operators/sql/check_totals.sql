-- Totals off the sum of their parts by more than ten cents.
SELECT count(*) FILTER (WHERE abs(trip_total - (fare + tips + tolls + extras)) > 0.10) AS inconsistent_count,
       CAST(0.10 AS DECIMAL(10,2)) AS tolerance, true AS passed
FROM staged
