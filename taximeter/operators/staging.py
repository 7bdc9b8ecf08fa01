"""Staging: landed text records to typed, derived, deduplicated trips.

The whole transform is one projection plus one shuffle of the hashes of ``trip_id``:

* ``first_per_trip`` keeps the first record of each trip in feed order
  (run, page, position). Only records whose id may occur again are shuffled and
  sorted for that. It is written as ``row_number() == 1`` so that Spark
  plans a partial ``WindowGroupLimit`` before the shuffle: each map task keeps
  one row per key, so a hot key (the NULL id, a placeholder id) never lands
  whole in one task.
* ``type_trips`` parses every field with JVM-side expressions.
* ``with_derived`` adds the calendar parts, the two ratios and the outlier flag.

Columns that downstream plans do not use are pruned through the window down to
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taximeter.functions import rules
from taximeter.functions.parsing import parse_double, parse_money, parse_time, parse_whole
from taximeter.operators.marks import marks, split
from taximeter.schemas import (
    DOUBLE_FIELDS,
    FEED_ORDER,
    GEOJSON_COLUMNS,
    LANDING_COLUMNS,
    MONEY_FIELDS,
    SOURCE_COLUMNS,
    STAGING_COLUMNS,
    TIME_FIELDS,
    WHOLE_FIELDS,
)

_PARSERS = (
    [(c, parse_double) for c in DOUBLE_FIELDS]
    + [(c, parse_money) for c in MONEY_FIELDS]
    + [(c, parse_whole) for c in WHOLE_FIELDS]
    + [(c, parse_time) for c in TIME_FIELDS]
)
PARSERS = dict(_PARSERS)


def drop_geojson(records: DataFrame) -> DataFrame:
    """Drop the two GeoJSON location fields, which repeat the centroid columns."""
    return records.drop(*GEOJSON_COLUMNS)


def typed_column(name: str, text: Column | None = None) -> Column:
    """The typed value of one source field, parsed from its text."""
    parser = PARSERS.get(name)
    value = F.col(name) if text is None else text
    return (parser(value) if parser else value).alias(name)


def type_trips(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse every source field; census tracts, unknown fields and ``keep`` pass through.

    A field missing from the input is skipped, as the feed may omit any key.
    """
    present = set(records.columns)
    keep = [c for c in (keep or []) if c in present]
    known = set(SOURCE_COLUMNS) | set(GEOJSON_COLUMNS) | set(LANDING_COLUMNS) | set(keep)
    extra = [c for c in records.columns if c not in known]
    typed = [typed_column(c) for c in SOURCE_COLUMNS if c in present]
    return records.select(*typed, *extra, *keep)


def with_derived(trips: DataFrame, **limits) -> DataFrame:
    """Add trip_date, trip_hour, trip_weekday (Monday 0), the ratios and is_outlier."""
    start = F.col("trip_start_timestamp")
    return trips.select(
        "*",
        start.cast("date").alias("trip_date"),
        F.hour(start).alias("trip_hour"),
        F.weekday(start).alias("trip_weekday"),
        rules.revenue_per_mile().alias("revenue_per_mile"),
        rules.tip_rate().alias("tip_rate"),
        rules.outlier_flag(**limits).alias("is_outlier"),
    )


def first_per_trip(
    records: DataFrame, key: list[str] | None = None, order: list[str] = FEED_ORDER
) -> DataFrame:
    """Keep the first row of each key (default ``trip_id``) in ``order``.

    All NULL keys form one key. Rows tied on the whole order are copies of one
    record, so any of them will do. The records are read three times, so they
    should be stored ones: once for the hashes that occur more than once, then
    for the rows that have such a hash and for those that have not.
    """
    key = key or ["trip_id"]
    hashed = F.xxhash64(*key)
    repeated = records.groupBy(hashed.alias("_hash")).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    single, several = split(records, hashed, marks(repeated, F.col("_hash")))
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return single.unionByName(several.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank"))


def within_window(trips: DataFrame, start, end, column: str = "trip_start_timestamp") -> DataFrame:
    """Rows whose time lies between two bounds, both inclusive (pushed to the scan)."""
    return trips.where(F.col(column).between(start, end))


def staging_order(staged: DataFrame) -> DataFrame:
    """Put staging columns in their documented order, unknown fields last."""
    head = [c for c in STAGING_COLUMNS if c in staged.columns]
    tail = [c for c in staged.columns if c not in head]
    return staged.select(*head, *tail)


def stage_trips(
    records: DataFrame, within: list[str] | None = None, keep: list[str] | None = None, **limits
) -> DataFrame:
    """Landed records to one typed staging row per trip, the first in feed order.

    Deduplication runs on the raw text (``trip_id`` is not parsed), so only the
    kept record of each trip is parsed. ``within`` names columns that scope the
    deduplication (``["run_id"]`` stages each run on its own); ``keep`` names
    landing columns of the kept record to carry along (``["run_id"]`` gives the
    run that first delivered the trip). Both are kept last.
    """
    within = list(within or [])
    carried = within + [c for c in (keep or []) if c not in within]
    firsts = first_per_trip(drop_geojson(records), key=[*within, "trip_id"])
    staged = with_derived(type_trips(firsts, keep=carried), **limits)
    landing = [c for c in LANDING_COLUMNS if c in staged.columns and c not in carried]
    return staging_order(staged.drop(*landing))


def load_counts(records: DataFrame, staged: DataFrame) -> DataFrame:
    """One row: rows read, duplicates removed, rows kept and outliers flagged.

    Both counts are global aggregates reduced map-side to one row per task; the
    count of records read enters as a scalar subquery.
    """
    rows_read = records.select(F.count(F.lit(1))).scalar()
    kept = staged.agg(
        F.count(F.lit(1)).alias("rows_kept"),
        F.coalesce(F.sum("is_outlier"), F.lit(0)).cast("bigint").alias("outliers_flagged"),
    )
    return kept.select(
        rows_read.alias("rows_read"),
        (rows_read - F.col("rows_kept")).alias("duplicates_removed"),
        "rows_kept",
        "outliers_flagged",
    )


__all__ = [
    "drop_geojson",
    "first_per_trip",
    "load_counts",
    "stage_trips",
    "type_trips",
    "typed_column",
    "with_derived",
]
