-- Tips of clean trips.
SELECT CAST(coalesce(sum(tips), 0) AS DECIMAL(20,2)) AS total_tips FROM staged WHERE is_outlier = 0
