"""The table kept by date: what a write changes, what a read and a key lookup touch. Rows are made up."""

from __future__ import annotations

import os
import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taximeter.sinks import dated
from taximeter.sinks.dated import DatedTable
from taximeter.sinks.store import OPEN_FILES, partitioned_write

SCHEMA = T.StructType(
    [T.StructField("trip_id", T.StringType()), T.StructField("trip_date", T.DateType())]
    + [T.StructField(name, T.IntegerType()) for name in ("fare", "place")]
)
FIRST, SECOND, THIRD = date(2026, 3, 1), date(2026, 3, 2), date(2026, 3, 3)


@pytest.fixture()
def table(spark, scratch):
    made = DatedTable(spark, f"{scratch}/t", SCHEMA, carried=["place"], buckets=8)
    made.merge(rows(spark, ("a", FIRST, 1, 5), ("b", FIRST, 2, 5), ("c", SECOND, 3, 5), ("d", None, 4, 5)), "start")
    return made


def rows(spark, *values):
    return spark.createDataFrame(values, SCHEMA)


def content(df) -> dict:
    return {r["trip_id"]: (r["trip_date"], r["fare"]) for r in df.collect()}


def folders(table: DatedTable) -> set[str]:
    return {f"{commit}/{date}" for date, commits in table.manifest()["dates"].items() for commit in commits}


def test_stored_rows_stay_unless_the_new_one_wins(spark, table):
    before = folders(table)
    written = table.merge(rows(spark, ("a", SECOND, 9, 9), ("e", THIRD, 5, 9), (None, THIRD, 6, 9)), metrics=[F.count(F.lit(1)).alias("n")])
    assert (written.dates, written.metrics) == (["2026-03-03"], {"n": 1})
    assert content(table.read()) == {"a": (FIRST, 1), "b": (FIRST, 2), "c": (SECOND, 3), "d": (None, 4), "e": (THIRD, 5)}
    assert before < folders(table)

    earlier = F.col("place") < F.col("stored_place")
    written = table.merge(rows(spark, ("a", SECOND, 7, 1), ("b", SECOND, 8, 6)), wins=earlier)
    assert written.dates == ["2026-03-01", "2026-03-02"]
    assert content(table.read()) == {"a": (SECOND, 7), "b": (FIRST, 2), "c": (SECOND, 3), "d": (None, 4), "e": (THIRD, 5)}
    # The date that lost a row was rewritten; the one that gained it kept its old files; the third was not touched.
    assert {f for f in before if not f.endswith("2026-03-01")} < folders(table)
    assert content(table.stored_keys(rows(spark, ("a", None, 0, 0))).withColumn("fare", F.col("place"))) == {"a": (SECOND, 1)}


def test_a_date_may_lose_its_last_row(spark, table):
    assert table.merge(rows(spark, ("c", THIRD, 3, 1), ("d", THIRD, 4, 1)), wins=F.lit(True)).dates == ["2026-03-02", "2026-03-03", "__HIVE_DEFAULT_PARTITION__"]
    assert set(table.manifest()["dates"]) == {"2026-03-01", "2026-03-03"}
    assert content(table.read(["2026-03-02"])) == {} and content(table.read(["2026-03-03"])) == {"c": (THIRD, 3), "d": (THIRD, 4)}


def test_a_token_is_written_once(spark, table):
    again = table.merge(rows(spark, ("x", THIRD, 1, 1)), "start")
    assert again.metrics is None and again.dates == ["2026-03-01", "2026-03-02", "__HIVE_DEFAULT_PARTITION__"]
    assert set(content(table.written("start"))) == set("abcd") == set(content(table.read()))


def test_a_write_cut_short_is_not_seen(spark, table, monkeypatch):
    def lost(manifest):
        raise RuntimeError("made up for the test: the job is lost before its write counts")

    monkeypatch.setattr(table, "_publish", lost)
    with pytest.raises(RuntimeError):
        table.merge(rows(spark, ("e", FIRST, 5, 1)), "second")
    monkeypatch.undo()
    assert "e" not in content(table.read())
    assert table.merge(rows(spark, ("e", FIRST, 5, 1)), "second").dates == ["2026-03-01"] and content(table.read())["e"] == (FIRST, 5)


def test_only_the_dates_and_buckets_that_are_needed_are_read(spark, table):
    day = table.read(["2026-03-02"]).inputFiles()
    assert day and all("trip_date=2026-03-02" in f for f in day)
    keys = table.stored_keys(rows(spark, ("a", None, 0, 0)))
    plan = keys._jdf.queryExecution().executedPlan().toString()
    (bucket,) = rows(spark, ("a", None, 0, 0)).select(table.bucket()).first()
    assert re.search(rf"PartitionFilters: \[[^\]]*bucket#\d+ = {bucket}\)", plan)


def test_compaction_joins_the_files_of_busy_dates(spark, table):
    for i in range(3):
        table.merge(rows(spark, (f"n{i}", FIRST, i, 1)))
    before = content(table.read())
    assert table.compact(3) == ["2026-03-01"] and table.compact(3) == []
    assert content(table.read()) == before and len(table.manifest()["dates"]["2026-03-01"]) == 1
    assert set(content(table.stored_keys(table.read()).withColumn("fare", F.lit(0)))) == set(before)
    assert os.path.isdir(f"{table.path}/data")


@pytest.mark.parametrize("by_date", [True, False])
def test_dates_are_written_without_a_sort(spark, scratch, monkeypatch, by_date):
    used, before = [], spark.conf.get(OPEN_FILES)

    def write(df, *args, **options):
        used.append(int(spark.conf.get(OPEN_FILES)))
        return partitioned_write(df, *args, **options)

    monkeypatch.setattr(dated, "partitioned_write", write)
    # More dates in a task than files are kept open.
    days = [(f"{day}{trip}", date(2026, 3, day), day, trip) for trip in "ab" for day in range(1, 31)]
    made = DatedTable(spark, f"{scratch}/days", SCHEMA)
    made.commit(rows(spark, *[(key, day, fare, 0) for key, day, fare, _ in days]).coalesce(1), by_date=by_date)
    assert content(made.read()) == {key: (day, fare) for key, day, fare, _ in days}
    assert used and min(used) > 0 and spark.conf.get(OPEN_FILES) == before
