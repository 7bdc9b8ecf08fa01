"""Bringing fact tables of an older layout into the current one.

Older fact tables are plain Parquet folders: any column order, wider whole
numbers and money, NaN for missing distances and coordinates, extra columns and
none of the derived ones. The current layout keeps facts by date with an index
of their keys, which also tells the two apart.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from taximeter.plans.loading import fact_table, seed_facts
from taximeter.sinks.dated import DatedTable


def migrate_facts(spark: SparkSession, source: str, target: str) -> DatedTable:
    """The facts stored under ``source`` in the current layout, written to ``target`` unless they have it already.

    NaN becomes null before the derived columns are computed, so a missing
    distance is no outlier. The older table stays as it is. A migration that was
    broken off is done anew; one that was finished is not repeated.
    """
    current = fact_table(spark, source)
    if current.exists():
        return current
    table = fact_table(spark, target)
    seed_facts(table, spark.read.parquet(source))
    return table
