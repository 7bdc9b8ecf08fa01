-- Trips that end before they start.
SELECT count(*) FILTER (WHERE trip_end_timestamp < trip_start_timestamp) AS incoherent_count,
       count(*) FILTER (WHERE trip_end_timestamp < trip_start_timestamp) = 0 AS passed
FROM staged
