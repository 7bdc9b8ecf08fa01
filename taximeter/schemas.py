"""Schemas, column lists and keys of every table the library reads or writes.

The landed feed is all text; staging and the fact table are typed; the five
summary tables ("marts") have fixed column orders and keys.
"""

from __future__ import annotations

from pyspark.sql import types as T

# GeoJSON point as the feed sends it: [longitude, latitude].
GEO_POINT = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ]
)

# Landed source records: every source field is text exactly as sent, plus
# where and when the record was fetched.
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("taxi_id", T.StringType()),
        T.StructField("trip_start_timestamp", T.StringType()),
        T.StructField("trip_end_timestamp", T.StringType()),
        T.StructField("trip_seconds", T.StringType()),
        T.StructField("trip_miles", T.StringType()),
        T.StructField("pickup_census_tract", T.StringType()),
        T.StructField("dropoff_census_tract", T.StringType()),
        T.StructField("pickup_community_area", T.StringType()),
        T.StructField("dropoff_community_area", T.StringType()),
        T.StructField("fare", T.StringType()),
        T.StructField("tips", T.StringType()),
        T.StructField("tolls", T.StringType()),
        T.StructField("extras", T.StringType()),
        T.StructField("trip_total", T.StringType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("pickup_centroid_latitude", T.StringType()),
        T.StructField("pickup_centroid_longitude", T.StringType()),
        T.StructField("pickup_centroid_location", GEO_POINT),
        T.StructField("dropoff_centroid_latitude", T.StringType()),
        T.StructField("dropoff_centroid_longitude", T.StringType()),
        T.StructField("dropoff_centroid_location", GEO_POINT),
        T.StructField("run_id", T.LongType()),
        T.StructField("page", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

# Columns that say where a record came from; the order of a record in the feed.
LANDING_COLUMNS = ["run_id", "page", "pos", "fetched_at"]
FEED_ORDER = ["run_id", "page", "pos"]
GEOJSON_COLUMNS = ["pickup_centroid_location", "dropoff_centroid_location"]

# Typed source fields by parse rule.
DOUBLE_FIELDS = [
    "trip_miles",
    "pickup_centroid_latitude",
    "pickup_centroid_longitude",
    "dropoff_centroid_latitude",
    "dropoff_centroid_longitude",
]
MONEY_FIELDS = ["fare", "tips", "tolls", "extras", "trip_total"]
WHOLE_FIELDS = ["trip_seconds", "pickup_community_area", "dropoff_community_area"]
TIME_FIELDS = ["trip_start_timestamp", "trip_end_timestamp"]
NUMERIC_FIELDS = WHOLE_FIELDS + DOUBLE_FIELDS + MONEY_FIELDS

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)

# The 19 typed source columns of a trip, in stored order.
TRIP_SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("taxi_id", T.StringType()),
        T.StructField("trip_start_timestamp", T.TimestampNTZType()),
        T.StructField("trip_end_timestamp", T.TimestampNTZType()),
        T.StructField("trip_seconds", T.IntegerType()),
        T.StructField("trip_miles", T.DoubleType()),
        T.StructField("pickup_community_area", T.IntegerType()),
        T.StructField("dropoff_community_area", T.IntegerType()),
        T.StructField("fare", MONEY),
        T.StructField("tips", MONEY),
        T.StructField("tolls", MONEY),
        T.StructField("extras", MONEY),
        T.StructField("trip_total", MONEY),
        T.StructField("payment_type", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("pickup_centroid_latitude", T.DoubleType()),
        T.StructField("pickup_centroid_longitude", T.DoubleType()),
        T.StructField("dropoff_centroid_latitude", T.DoubleType()),
        T.StructField("dropoff_centroid_longitude", T.DoubleType()),
    ]
)
SOURCE_COLUMNS = TRIP_SOURCE_SCHEMA.fieldNames()

DERIVED_SCHEMA = T.StructType(
    [
        T.StructField("trip_date", T.DateType()),
        T.StructField("trip_hour", T.IntegerType()),
        T.StructField("trip_weekday", T.IntegerType()),
        T.StructField("revenue_per_mile", T.DoubleType()),
        T.StructField("tip_rate", T.DoubleType()),
        T.StructField("is_outlier", T.IntegerType()),
    ]
)

# fact_trips: source columns then derived columns; key trip_id.
FACT_SCHEMA = T.StructType(TRIP_SOURCE_SCHEMA.fields + DERIVED_SCHEMA.fields)
FACT_COLUMNS = FACT_SCHEMA.fieldNames()
FACT_KEY = ["trip_id"]

# Staging adds the census tracts, which the fact table does not keep.
PASS_THROUGH = ["pickup_census_tract", "dropoff_census_tract"]
STAGING_SCHEMA = T.StructType(
    FACT_SCHEMA.fields + [T.StructField(c, T.StringType()) for c in PASS_THROUGH]
)
STAGING_COLUMNS = STAGING_SCHEMA.fieldNames()


def _schema(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in spec])


L, I, D = T.LongType(), T.IntegerType(), T.DoubleType()

DAILY_KPIS_SCHEMA = _schema(
    [
        ("trip_date", T.DateType()),
        ("total_trips", L),
        ("active_taxis", L),
        ("total_revenue", MONEY_SUM),
        ("total_fare", MONEY_SUM),
        ("total_tips", MONEY_SUM),
        ("total_tolls", MONEY_SUM),
        ("total_extras", MONEY_SUM),
        ("total_trip_miles", D),
        ("total_trip_seconds", L),
        ("outlier_count", L),
    ]
)
HOURLY_KPIS_SCHEMA = _schema(
    [
        ("trip_date", T.DateType()),
        ("trip_hour", I),
        ("trip_weekday", I),
        ("total_trips", L),
        ("active_taxis", L),
        ("total_revenue", MONEY_SUM),
        ("total_fare", MONEY_SUM),
        ("total_tips", MONEY_SUM),
        ("total_tolls", MONEY_SUM),
        ("total_extras", MONEY_SUM),
        ("total_trip_seconds", L),
        ("total_trip_miles", D),
    ]
)
ZONE_KPIS_SCHEMA = _schema(
    [
        ("pickup_community_area", I),
        ("dropoff_community_area", I),
        ("total_trips", L),
        ("active_taxis", L),
        ("total_revenue", MONEY_SUM),
        ("total_fare", MONEY_SUM),
        ("total_trip_miles", D),
    ]
)
ZONE_COORDS_SCHEMA = _schema(
    [("community_area", I), ("avg_latitude", D), ("avg_longitude", D)]
)
PAYMENT_KPIS_SCHEMA = _schema(
    [
        ("trip_date", T.DateType()),
        ("payment_type", T.StringType()),
        ("company", T.StringType()),
        ("total_trips", L),
        ("total_revenue", MONEY_SUM),
        ("total_tips", MONEY_SUM),
        ("total_fare", MONEY_SUM),
    ]
)

# Each mart's key columns, in key order.
MART_KEYS = {
    "daily_kpis": ["trip_date"],
    "hourly_kpis": ["trip_date", "trip_hour"],
    "zone_kpis": ["pickup_community_area", "dropoff_community_area"],
    "zone_coords": ["community_area"],
    "payment_kpis": ["trip_date", "payment_type", "company"],
}
MART_SCHEMAS = {
    "daily_kpis": DAILY_KPIS_SCHEMA,
    "hourly_kpis": HOURLY_KPIS_SCHEMA,
    "zone_kpis": ZONE_KPIS_SCHEMA,
    "zone_coords": ZONE_COORDS_SCHEMA,
    "payment_kpis": PAYMENT_KPIS_SCHEMA,
}
MART_NAMES = list(MART_KEYS)
