-- Mean non-null fare of clean trips.
SELECT CAST(sum(fare) AS DOUBLE) / nullif(count(fare), 0) AS avg_fare FROM staged WHERE is_outlier = 0
