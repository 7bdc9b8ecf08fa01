-- Outliers overall and per rule; the percentage is rounded half up to 4 places.
SELECT outlier_count, rate AS outlier_rate_pct, trip_seconds_gt_3h, trip_miles_gt_100, negative_fare,
       end_before_start, coalesce(rate < 1.0, false) AS passed
FROM (
    SELECT CAST(sum(is_outlier) AS BIGINT) AS outlier_count,
           CASE WHEN count(*) > 0 THEN floor((sum(is_outlier) * 2000000 + count(*)) / (2 * count(*))) / 10000.0 END AS rate,
           count(*) FILTER (WHERE trip_seconds > 10800) AS trip_seconds_gt_3h,
           count(*) FILTER (WHERE trip_miles > 100) AS trip_miles_gt_100,
           count(*) FILTER (WHERE fare < 0) AS negative_fare,
           count(*) FILTER (WHERE trip_end_timestamp < trip_start_timestamp) AS end_before_start
    FROM staged
) o
