-- Rows against distinct non-null trip ids.
SELECT count(*) AS total, count(DISTINCT trip_id) AS "unique",
       count(*) - count(DISTINCT trip_id) AS duplicates,
       count(*) = count(DISTINCT trip_id) AS passed
FROM staged
