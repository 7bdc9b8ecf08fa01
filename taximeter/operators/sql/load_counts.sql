-- Rows read, duplicates removed, rows kept and outliers flagged.
SELECT
    (SELECT count(*) FROM trip_records) AS rows_read,
    (SELECT count(*) FROM trip_records) - count(*) AS duplicates_removed,
    count(*) AS rows_kept,
    CAST(coalesce(sum(is_outlier), 0) AS BIGINT) AS outliers_flagged
FROM staged
