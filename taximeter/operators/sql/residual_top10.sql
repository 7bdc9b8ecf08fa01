-- The ten most frequent absolute residuals among mismatched trips, ties by value.
SELECT diff, trips FROM (
    SELECT CAST(abs(trip_total - (fare + tips + tolls + extras + 0.50)) AS DECIMAL(14,2)) AS diff, count(*) AS trips
    FROM staged
    WHERE abs(trip_total - (fare + tips + tolls + extras + 0.50)) > 0.10
    GROUP BY 1
    ORDER BY trips DESC, diff
    LIMIT 10
) t
