"""Ids travel in half their size and arrive as they were."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from taximeter.functions.packing import packed, rebalanced, unpacked
from taximeter.operators import dictionary, marts
from taximeter.operators.staging import stage_trips
from taximeter.sinks.store import VersionedTable
from tests.records import records

# Made up for the test: digits in both cases, an odd number of them, and texts that are no digits or end like packed ones.
TEXTS = ["0a1b" * 10, "0A1B" * 10, "abc", "0abc", "", "taxi é", "0a1b\x01", "0a1b\x00", "\x0a\x1b", None]


def test_packed_texts_come_back_and_stay_different(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "text string").select("text", packed(F.col("text")).alias("data"))
    got = rows.select("text", unpacked(F.col("data")).alias("back"), F.length("data").alias("size"), F.hex("data").alias("data")).collect()
    assert [r["back"] for r in got] == TEXTS
    assert len({r["data"] for r in got}) == len(TEXTS)
    assert got[0]["size"] == 21


def test_rebalanced_rows_keep_their_ids(spark):
    rows = spark.createDataFrame([(t, t, i % 2) for i, t in enumerate(TEXTS)], "trip_id string, taxi_id string, part int")
    got = rebalanced(rows, ["part"])
    assert got.schema == rows.schema
    assert sorted(map(repr, got.collect())) == sorted(map(repr, rows.collect()))


def test_taxis_that_differ_in_case_are_counted_apart(spark):
    rows = spark.createDataFrame([(t,) for t in [*TEXTS, *TEXTS]], "taxi_id string")
    assert rows.agg(marts.taxi_count()).first()[0] == len(TEXTS) - 1


def test_measures_are_not_shuffled_for_each_taxi(spark):
    trips = stage_trips(records(spark, *[{"trip_id": str(i), "taxi_id": f"cab{i % 3}"} for i in range(6)], {"trip_id": "x", "taxi_id": None}))
    for build in (marts.daily_kpis, marts.hourly_kpis, marts.zone_kpis):
        mart = build(trips)
        row = mart.first()
        assert (row["total_trips"], row["active_taxis"], row["total_fare"]) == (7, 3, 7 * trips.first()["fare"])
        # The plan has a row for each taxi and, apart from these, one with the measures.
        assert "Expand" in mart._jdf.queryExecution().optimizedPlan().toString()


def test_a_file_holds_each_of_many_taxis_once(spark, scratch):
    # Made-up ids, as long as the feed's: 10,000 taxis with four trips each.
    taxis = spark.range(40_000, numPartitions=1).select(F.sha2((F.col("id") % 10_000).cast("string"), 512).alias("taxi_id"))
    table = VersionedTable(spark, f"{scratch}/taxis")
    stored = sum(file.stat().st_size for file in Path(table.write_version(taxis)).glob("*.parquet"))
    assert stored < 2 * 10_000 * 64
    assert table.read().distinct().count() == 10_000


def test_the_dictionary_shuffles_packed_texts_and_measures_them_whole(spark):
    rows = spark.createDataFrame([(t,) for t in [*TEXTS, *TEXTS]], "trip_id string")
    described = dictionary.data_dictionary(rows)
    row = described.first()
    assert (row["nulls"], row["distinct_values"], row["min_length"], row["max_length"]) == (2, len(TEXTS) - 1, 0, 40)
    assert "unhex" in described._jdf.queryExecution().optimizedPlan().toString()
