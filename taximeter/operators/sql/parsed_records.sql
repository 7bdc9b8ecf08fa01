-- Every landed record typed with the same guards as the Spark parse: plain
-- numbers only (finite doubles, half-up money, whole ints) and ISO date-times.
-- The raw text of each parsed field is kept as raw_<field>.
SELECT
    trip_id,
    taxi_id,
    trip_start_timestamp,
    trip_end_timestamp,
    CASE WHEN d_trip_seconds = floor(d_trip_seconds) AND abs(d_trip_seconds) < 2147483648 THEN CAST(d_trip_seconds AS INTEGER) END AS trip_seconds,
    trip_miles,
    CASE WHEN d_pickup_community_area = floor(d_pickup_community_area) AND abs(d_pickup_community_area) < 2147483648 THEN CAST(d_pickup_community_area AS INTEGER) END AS pickup_community_area,
    CASE WHEN d_dropoff_community_area = floor(d_dropoff_community_area) AND abs(d_dropoff_community_area) < 2147483648 THEN CAST(d_dropoff_community_area AS INTEGER) END AS dropoff_community_area,
    fare,
    tips,
    tolls,
    extras,
    trip_total,
    payment_type,
    company,
    pickup_centroid_latitude,
    pickup_centroid_longitude,
    dropoff_centroid_latitude,
    dropoff_centroid_longitude,
    pickup_census_tract,
    dropoff_census_tract,
    run_id,
    page,
    pos,
    raw_trip_miles,
    raw_pickup_centroid_latitude,
    raw_pickup_centroid_longitude,
    raw_dropoff_centroid_latitude,
    raw_dropoff_centroid_longitude,
    raw_fare,
    raw_tips,
    raw_tolls,
    raw_extras,
    raw_trip_total,
    raw_trip_seconds,
    raw_pickup_community_area,
    raw_dropoff_community_area,
    raw_trip_start_timestamp,
    raw_trip_end_timestamp
FROM (
    SELECT
        trip_id, taxi_id, payment_type, company, pickup_census_tract, dropoff_census_tract,
        run_id, page, pos,
        CASE WHEN regexp_full_match(trip_miles, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(try_cast(trim(trip_miles) AS DOUBLE)) THEN try_cast(trim(trip_miles) AS DOUBLE) END AS trip_miles,
        CASE WHEN regexp_full_match(pickup_centroid_latitude, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(try_cast(trim(pickup_centroid_latitude) AS DOUBLE)) THEN try_cast(trim(pickup_centroid_latitude) AS DOUBLE) END AS pickup_centroid_latitude,
        CASE WHEN regexp_full_match(pickup_centroid_longitude, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(try_cast(trim(pickup_centroid_longitude) AS DOUBLE)) THEN try_cast(trim(pickup_centroid_longitude) AS DOUBLE) END AS pickup_centroid_longitude,
        CASE WHEN regexp_full_match(dropoff_centroid_latitude, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(try_cast(trim(dropoff_centroid_latitude) AS DOUBLE)) THEN try_cast(trim(dropoff_centroid_latitude) AS DOUBLE) END AS dropoff_centroid_latitude,
        CASE WHEN regexp_full_match(dropoff_centroid_longitude, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(try_cast(trim(dropoff_centroid_longitude) AS DOUBLE)) THEN try_cast(trim(dropoff_centroid_longitude) AS DOUBLE) END AS dropoff_centroid_longitude,
        CASE WHEN regexp_full_match(fare, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN try_cast(trim(fare) AS DECIMAL(10,2)) END AS fare,
        CASE WHEN regexp_full_match(tips, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN try_cast(trim(tips) AS DECIMAL(10,2)) END AS tips,
        CASE WHEN regexp_full_match(tolls, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN try_cast(trim(tolls) AS DECIMAL(10,2)) END AS tolls,
        CASE WHEN regexp_full_match(extras, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN try_cast(trim(extras) AS DECIMAL(10,2)) END AS extras,
        CASE WHEN regexp_full_match(trip_total, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN try_cast(trim(trip_total) AS DECIMAL(10,2)) END AS trip_total,
        CASE WHEN regexp_full_match(trip_seconds, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(try_cast(trim(trip_seconds) AS DOUBLE)) THEN try_cast(trim(trip_seconds) AS DOUBLE) END AS d_trip_seconds,
        CASE WHEN regexp_full_match(pickup_community_area, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(try_cast(trim(pickup_community_area) AS DOUBLE)) THEN try_cast(trim(pickup_community_area) AS DOUBLE) END AS d_pickup_community_area,
        CASE WHEN regexp_full_match(dropoff_community_area, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(try_cast(trim(dropoff_community_area) AS DOUBLE)) THEN try_cast(trim(dropoff_community_area) AS DOUBLE) END AS d_dropoff_community_area,
        CASE WHEN regexp_full_match(trip_start_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN try_cast(trip_start_timestamp AS TIMESTAMP) END AS trip_start_timestamp,
        CASE WHEN regexp_full_match(trip_end_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN try_cast(trip_end_timestamp AS TIMESTAMP) END AS trip_end_timestamp,
        trip_miles AS raw_trip_miles,
        pickup_centroid_latitude AS raw_pickup_centroid_latitude,
        pickup_centroid_longitude AS raw_pickup_centroid_longitude,
        dropoff_centroid_latitude AS raw_dropoff_centroid_latitude,
        dropoff_centroid_longitude AS raw_dropoff_centroid_longitude,
        fare AS raw_fare,
        tips AS raw_tips,
        tolls AS raw_tolls,
        extras AS raw_extras,
        trip_total AS raw_trip_total,
        trip_seconds AS raw_trip_seconds,
        pickup_community_area AS raw_pickup_community_area,
        dropoff_community_area AS raw_dropoff_community_area,
        trip_start_timestamp AS raw_trip_start_timestamp,
        trip_end_timestamp AS raw_trip_end_timestamp
    FROM trip_records
) parsed
