-- Least-squares fit of fare on miles and seconds over clean complete rows.
SELECT CASE WHEN ok THEN my - b1 * m1 - b2 * m2 END AS intercept,
       CASE WHEN ok THEN b1 END AS per_mile,
       CASE WHEN ok THEN b2 END AS per_second,
       CASE WHEN ok AND vyy > 0 THEN (b1 * v1y + b2 * v2y) / vyy END AS r2,
       n AS n_rows
FROM (
    SELECT *, (v1y * v22 - v2y * v12) / nullif(det, 0) AS b1, (v2y * v11 - v1y * v12) / nullif(det, 0) AS b2,
           n >= 3 AND det > 1e-12 * v11 * v22 AND det > 0 AS ok
    FROM (
        SELECT *, v11 * v22 - v12 * v12 AS det
        FROM (
            SELECT count(*) AS n, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2,
                   var_pop(x1) AS v11, var_pop(x2) AS v22, covar_pop(x1, x2) AS v12,
                   covar_pop(x1, y) AS v1y, covar_pop(x2, y) AS v2y, var_pop(y) AS vyy
            FROM (SELECT CAST(fare AS DOUBLE) AS y, trip_miles AS x1, CAST(trip_seconds AS DOUBLE) AS x2
                  FROM staged
                  WHERE is_outlier = 0 AND fare IS NOT NULL AND trip_miles IS NOT NULL AND trip_seconds IS NOT NULL) r
        ) m
    ) d
) s
