"""Correcting a past period of the fact table from the latest records of its trips.

The feed revises trips after they have been loaded, and the load keeps what it
stored first. A reload takes the latest record of every trip, keeps those that
start in a window, and puts them in place of the stored rows. Only rows that
really differ are written, so only their dates are rewritten, and reloading a
window again changes nothing. A trip may have moved: the date that it left is
rewritten as well, and the marts of both dates are refreshed.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taximeter.operators.marks import marks, split
from taximeter.operators.staging import drop_geojson, first_per_trip, type_trips, with_derived, within_window
from taximeter.plans.loading import ntz, refresh_dated_marts, typed_facts
from taximeter.schemas import FEED_ORDER
from taximeter.sinks.dated import DatedTable
from taximeter.sinks.store import KeyedTable, VersionedTable


def latest_trips(records: DataFrame) -> DataFrame:
    """Every trip with an id as its last record in the feed has it, in fact layout."""
    known = drop_geojson(records).where(F.col("trip_id").isNotNull())
    last = first_per_trip(known, order=[F.desc(c) for c in FEED_ORDER])
    return with_derived(type_trips(last)).select(*typed_facts())


def stored_versions(facts: DatedTable, latest: DataFrame) -> DataFrame:
    """The stored rows of the given trips, and perhaps a few others, found without a shuffle of all trips of their dates."""
    hashed = F.xxhash64(facts.key)
    stored = facts.read(facts.dates_of(facts.stored_keys(latest)))
    return split(stored, hashed, marks(latest, hashed))[1]


def reload_window(
    facts: DatedTable, records: DataFrame, start: datetime, end: datetime, mart: Callable[[str], KeyedTable] | None = None
) -> list[str]:
    """Replace the facts of trips whose latest record starts from ``start`` to ``end``, both inclusive.

    All values are replaced, nulls included, wherever the stored row lies; a
    trip that is not stored yet is added. With ``mart``, the dated marts are
    refreshed for the dates that changed, which are returned.
    """
    spark = records.sparkSession
    scratch = lambda name: VersionedTable(spark, f"{facts.path}/reloads/{name}", facts.schema)
    latest, changed = scratch("latest"), scratch("changed")
    latest.write_version(within_window(latest_trips(records), ntz(start), ntz(end)))
    changed.write_version(latest.read().subtract(stored_versions(facts, latest.read())), partition_by=[facts.date])  # null equals null here
    if changed.read().isEmpty():
        return []
    dates = facts.merge(changed.read(), wins=F.lit(True), by_date=True).dates
    if mart is not None:
        refresh_dated_marts(facts, mart, dates)
    return dates
