"""A star schema over the fact table: trips with keys, and dimensions to describe them.

A dimension has one row for each distinct value of the facts, null included, so
no key of a trip is ever null. Text counts as it was sent. Keys last: a load
gives keys to values that are new and keeps all others, so trips loaded earlier
need no change. New keys are given out by all tasks at once, each from a range
of its own above those in use, so they are unique but have gaps.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taximeter.schemas import FACT_SCHEMA
from taximeter.sinks.dated import DatedTable
from taximeter.sinks.store import KeyedTable


@dataclass(frozen=True)
class Dimension:
    """A dimension table: its name and the fact columns that it describes, each with its key's name."""

    name: str
    columns: dict[str, str]

    @property
    def schema(self) -> T.StructType:
        (kind,) = {FACT_SCHEMA[c].dataType.simpleString(): FACT_SCHEMA[c].dataType for c in self.columns}.values()
        return T.StructType([T.StructField("key", T.LongType()), T.StructField("value", kind)])


DIMENSIONS = [
    Dimension("date", {"trip_date": "date_key"}),
    Dimension("taxi", {"taxi_id": "taxi_key"}),
    Dimension("company", {"company": "company_key"}),
    Dimension("payment", {"payment_type": "payment_key"}),
    Dimension("area", {"pickup_community_area": "pickup_area_key", "dropoff_community_area": "dropoff_area_key"}),
]
KEYS = {column: key for d in DIMENSIONS for column, key in d.columns.items()}
MEASURES = ["trip_seconds", "trip_miles", "fare", "tips", "tolls", "extras", "trip_total", "is_outlier"]
# Trips stay stored by date, so the date itself is kept beside its key.
TRIPS = T.StructType(
    [FACT_SCHEMA["trip_id"], *[T.StructField(key, T.LongType()) for key in KEYS.values()], FACT_SCHEMA["trip_date"], *[FACT_SCHEMA[m] for m in MEASURES]]
)


class StarSchema:
    """The trip fact and its five dimension tables under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.trips = DatedTable(spark, f"{path.rstrip('/')}/trips", TRIPS)
        self.tables = {d.name: KeyedTable(spark, f"{path.rstrip('/')}/{d.name}", ["key"], d.schema) for d in DIMENSIONS}

    def add_members(self, dimension: Dimension, facts: DataFrame) -> None:
        """Give keys to the values that the dimension does not have yet."""
        table = self.tables[dimension.name]
        values = reduce(DataFrame.unionAll, [facts.select(F.col(c).alias("value")).distinct() for c in dimension.columns]).distinct()
        stored, used = table.read(), 0
        if stored is not None:
            values = values.join(stored.select(F.col("value").alias("known")), F.expr("value <=> known"), "left_anti")
            used = stored.agg(F.max("key")).first()[0] or 0
        # The new keys are written before anything reads them, so they never change.
        new = values.select((F.monotonically_increasing_id() + used + 1).alias("key"), "value")
        table.replace_part(new, F.lit(False))

    def load(self, facts: DataFrame) -> None:
        """Add the facts whose trip is not there yet, and the members that they need."""
        for dimension in DIMENSIONS:
            self.add_members(dimension, facts)
        keyed = facts
        for dimension in DIMENSIONS:
            for column, key in dimension.columns.items():
                members = self.tables[dimension.name].read().select(F.col("key").alias(key), F.col("value").alias(f"{key}_value"))
                keyed = keyed.join(members, F.col(column).eqNullSafe(F.col(f"{key}_value")))
        self.trips.merge(keyed.select(TRIPS.fieldNames()))

    def read(self) -> DataFrame:
        """The trips joined to all dimensions: the id, the six keys, the six values and the measures."""
        rows = self.trips.read().drop("trip_date")
        for dimension in DIMENSIONS:
            for column, key in dimension.columns.items():
                members = self.tables[dimension.name].read().select(F.col("key").alias(key), F.col("value").alias(column))
                rows = rows.join(members, key)
        return rows.select("trip_id", *KEYS.values(), *KEYS, *MEASURES)
