-- Company names equal after trimming, removing accents and lower-casing.
-- (DuckDB's strip_accents stands in for compatibility decomposition here.)
SELECT folded_name, list_sort(list(DISTINCT company)) AS spellings, count(*) AS trips
FROM (SELECT company, lower(strip_accents(trim(company))) AS folded_name FROM staged WHERE company IS NOT NULL) c
GROUP BY folded_name
HAVING count(DISTINCT company) >= 2
