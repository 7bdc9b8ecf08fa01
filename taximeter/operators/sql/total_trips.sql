-- Clean trips with a trip id.
SELECT count(trip_id) AS total_trips FROM staged WHERE is_outlier = 0
