"""Readers for the landed tables: trip records, stored trips and fetch runs.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder
given by the caller. Trip records are read with the declared all-text schema,
so a file whose writer typed a field differently cannot change the parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taximeter.schemas import RAW_TRIP_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def trip_records(spark: SparkSession, folder: str) -> DataFrame:
    """Landed source records, one row per record as landed, repeats included."""
    return spark.read.schema(RAW_TRIP_SCHEMA).parquet(table_path(folder, "trip_records"))


def stored_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips a previous load stored in the fact table."""
    return read_table(spark, folder, "stored_trips")


def fetch_runs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per fetch run: mode, requested window, page size and lookback."""
    return read_table(spark, folder, "fetch_runs")


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail fast when a required input has no rows; reads at most one row."""
    if df.isEmpty():
        raise ValueError(f"no {what} to process")
    return df
