"""Sums behind the two zone marts, kept so that new trips can be added to them.

The zone marts have no date, so new trips anywhere change them. Their averages
and distinct counts cannot be updated from the marts alone. These tables keep
what can be added up: for each pair of areas and taxi the number of trips and
the totals, and for each area the number of trip ends and the sums of their
coordinates. A refresh reads the new trips and these sums, never older trips.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taximeter.functions.packing import packed, unpacked
from taximeter.operators import marts
from taximeter.sinks.store import KeyedTable, SegmentedTable

PAIR = ["pickup_community_area", "dropoff_community_area"]
MONEY = {"total_revenue": "trip_total", "total_fare": "fare"}


def parts(name: str) -> list[Column]:
    """The two sums that a total of doubles is made of (see ``marts.double_total``)."""
    return [F.coalesce(marts.decimal_part(F.col(name)), F.lit(0)).cast(marts.EXACT).alias(f"{name}_exact"), marts.double_part(F.col(name)).alias(f"{name}_rest")]


def pair_sums(trips: DataFrame) -> DataFrame:
    """Clean trips by area pair and taxi; a missing area is ``OUTSIDE_CITY``."""
    areas = [F.coalesce(c, F.lit(marts.OUTSIDE_CITY)).alias(c) for c in PAIR]
    measures = [marts.money_total(column).alias(total) for total, column in MONEY.items()]
    taxi = packed(F.col("taxi_id")).alias("taxi_id")
    sums = trips.where(marts.clean()).groupBy(*areas, taxi).agg(marts.trip_count().alias("total_trips"), *measures, *parts("trip_miles"))
    return sums.withColumn("taxi_id", unpacked(F.col("taxi_id")))


def area_sums(trips: DataFrame) -> DataFrame:
    """Located trip ends by area."""
    ends = marts.trip_ends(trips).dropna(subset=["community_area", "latitude", "longitude"])
    return ends.groupBy("community_area").agg(F.count(F.lit(1)).alias("ends"), *parts("latitude"), *parts("longitude"))


def added_up(sums: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each key, with every other column summed in its own type."""
    totals = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in sums.schema if f.name not in keys]
    return sums.groupBy(*keys).agg(*totals)


def zone_kpis(sums: DataFrame) -> DataFrame:
    """The mart from its sums, which have one row for each pair and taxi."""
    totals = [F.sum(c).cast(sums.schema[c].dataType).alias(c) for c in ("total_trips", *MONEY, "trip_miles_exact", "trip_miles_rest")]
    miles = F.col("trip_miles_exact").cast("double") + F.col("trip_miles_rest")
    zones = sums.groupBy(*PAIR).agg(F.count("taxi_id").alias("active_taxis"), *totals)
    return zones.select(*PAIR, "total_trips", "active_taxis", *MONEY, miles.alias("total_trip_miles"))


def zone_coords(sums: DataFrame) -> DataFrame:
    mean = lambda c: (F.col(f"{c}_exact") / F.col("ends")).cast("double") + F.col(f"{c}_rest") / F.col("ends")
    return sums.select("community_area", *[mean(c).alias(f"avg_{c}") for c in ("latitude", "longitude")])


SUMS = {"zone_kpis": ([*PAIR, "taxi_id"], pair_sums, zone_kpis), "zone_coords": (["community_area"], area_sums, zone_coords)}


class ZoneSums:
    """The stored sums, one table for each mart; each refresh writes the next segment, which holds all sums so far."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def refresh(self, added: DataFrame, number: int, mart: Callable[[str], KeyedTable]) -> None:
        """Add trips to the sums as refresh ``number`` and bring both marts up to date; a repeated refresh adds nothing twice."""
        for name, (keys, summed, build) in SUMS.items():
            table = SegmentedTable(self.spark, f"{self.path}/{name}", keys)
            sums = summed(added)
            earlier = table.segments().get(number - 1)
            if earlier is not None:
                sums = added_up(sums.unionByName(self.spark.read.schema(sums.schema).parquet(earlier)), keys)
            _, path, _ = table.write_segment(sums, number)
            mart(name).replace_part(build(self.spark.read.parquet(path)), F.lit(True))


__all__ = ["ZoneSums"]
