"""A data dictionary of the fact table: what each column means and what it holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taximeter.functions.packing import packed, unpacked

MEANINGS = {
    "trip_id": "Identifier of the trip in the feed; one row each",
    "taxi_id": "Identifier of the taxi",
    "trip_start_timestamp": "When the trip began, to the quarter of an hour",
    "trip_end_timestamp": "When the trip ended, to the quarter of an hour",
    "trip_seconds": "Duration in seconds",
    "trip_miles": "Distance in miles",
    "pickup_community_area": "Number of the area where the trip began; missing outside the city",
    "dropoff_community_area": "Number of the area where the trip ended; missing outside the city",
    "fare": "Fare in dollars",
    "tips": "Tips in dollars, without cash tips",
    "tolls": "Tolls in dollars",
    "extras": "Extra charges in dollars",
    "trip_total": "Total cost in dollars, as recorded",
    "payment_type": "How the trip was paid",
    "company": "Taxi company, as spelt in the feed",
    "pickup_centroid_latitude": "Latitude of the middle of the pickup area, in degrees",
    "pickup_centroid_longitude": "Longitude of the middle of the pickup area, in degrees",
    "dropoff_centroid_latitude": "Latitude of the middle of the dropoff area, in degrees",
    "dropoff_centroid_longitude": "Longitude of the middle of the dropoff area, in degrees",
    "trip_date": "Date of the start",
    "trip_hour": "Hour of the start, 0 to 23",
    "trip_weekday": "Weekday of the start, Monday 0",
    "revenue_per_mile": "Total cost by distance, to four places",
    "tip_rate": "Tips by fare, to four places",
    "is_outlier": "1 if the trip is too long or far, has a negative fare or ends before it starts",
}


def data_dictionary(facts: DataFrame) -> DataFrame:
    """One row for each column: type, meaning, missing and distinct values, and the range of numbers, times or text lengths.

    Every value becomes a row with its column's number, and equal ones are
    counted together before the shuffle, so distinct values are exact for all
    columns in one pass. Null and each value are one group, however common.
    Texts are shuffled packed, as most of them are ids.
    """

    def cell(position: int, field: T.StructField) -> Column:
        value, kind = F.col(field.name), field.dataType
        number = value + F.lit(0.0) if isinstance(kind, T.DoubleType) else value  # one zero, not two
        is_number, is_time, is_text = (isinstance(kind, k) for k in (T.NumericType, (T.DateType, T.TimestampNTZType), T.StringType))
        parts = {"position": F.lit(position), "value": packed(value) if is_text else number.cast("string"), "number": number if is_number else F.lit(None), "time": value if is_time else F.lit(None)}
        types = {"position": "int", "value": "binary", "number": "double", "time": "timestamp_ntz"}
        parts = {name: part.cast(types[name]) for name, part in parts.items()}
        return F.struct(*[part.alias(name) for name, part in parts.items()], F.lit(is_text).alias("is_text"))

    cells = F.array(*[cell(i, f) for i, f in enumerate(facts.schema, 1)])
    values = facts.select(F.inline(cells)).groupBy("position", "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("number").alias("number"), F.min("time").alias("time"), F.bool_or("is_text").alias("is_text")
    )
    length = F.when(F.col("is_text"), F.length(unpacked(F.col("value"))))
    ranges = {"number": F.col("number"), "time": F.col("time"), "length": length}
    found = values.groupBy("position").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        *[bound(value).alias(f"{side}_{name}") for name, value in ranges.items() for side, bound in (("min", F.min), ("max", F.max))],
    )
    columns = [(f.name, i, f.dataType.simpleString(), MEANINGS.get(f.name, f.name.replace("_", " "))) for i, f in enumerate(facts.schema, 1)]
    described = facts.sparkSession.createDataFrame(columns, "column_name string, position int, type string, description string")
    joined = described.join(found, "position", "left").fillna(0, ["nulls", "distinct_values"])
    return joined.select("column_name", "position", "type", "description", "nulls", "distinct_values", *[f"{side}_{name}" for name in ranges for side in ("min", "max")])
