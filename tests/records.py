"""Builders for small hand-made landed records and typed trips.

All values here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taximeter.schemas import RAW_TRIP_SCHEMA

BASE = {
    "trip_id": "t1",
    "taxi_id": "cab1",
    "trip_start_timestamp": "2026-03-04T17:45:00.000",
    "trip_end_timestamp": "2026-03-04T18:00:00.000",
    "trip_seconds": "900",
    "trip_miles": "3.5",
    "pickup_census_tract": None,
    "dropoff_census_tract": None,
    "pickup_community_area": "8",
    "dropoff_community_area": "32",
    "fare": "12.25",
    "tips": "2",
    "tolls": "0",
    "extras": "1",
    "trip_total": "15.25",
    "payment_type": "Cash",
    "company": "Fleet A",
    "pickup_centroid_latitude": "41.9",
    "pickup_centroid_longitude": "-87.6",
    "pickup_centroid_location": None,
    "dropoff_centroid_latitude": "41.8",
    "dropoff_centroid_longitude": "-87.7",
    "dropoff_centroid_location": None,
    "run_id": 1,
    "page": 1,
    "pos": 0,
    "fetched_at": None,
}


def records(spark: SparkSession, *rows: dict) -> DataFrame:
    """Landed records: each row overrides some fields of a plain valid record."""
    out = []
    for i, row in enumerate(rows):
        full = {**BASE, "pos": i, **row}
        out.append(tuple(full[f] for f in RAW_TRIP_SCHEMA.fieldNames()))
    return spark.createDataFrame(out, RAW_TRIP_SCHEMA)
