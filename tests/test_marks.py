"""Marks of key sets, and the plans that use them to shuffle few rows."""

from pyspark.sql import functions as F

from taximeter.operators.marks import marks, split
from taximeter.operators.staging import first_per_trip
from tests.records import records


def test_rows_without_a_mark_are_outside_the_set(spark):
    rows = spark.createDataFrame([(f"k{n}",) for n in range(200)] + [(None,)], "k string")
    chosen = rows.where("k like 'k1%' or k is null")
    hashed = F.xxhash64("k")
    without, marked = ({r["k"] for r in part.collect()} for part in split(rows, hashed, marks(chosen, hashed)))
    assert {r["k"] for r in chosen.collect()} <= marked
    assert without | marked == {r["k"] for r in rows.collect()} and not without & marked and len(without) > 80


def test_only_records_whose_id_may_repeat_are_sorted(spark):
    firsts = first_per_trip(records(spark, {"trip_id": "a"}, {"trip_id": "a"}, {"trip_id": "b"}, {"trip_id": None}, {"trip_id": None}))
    assert sorted(str(r["trip_id"]) for r in firsts.collect()) == ["None", "a", "b"]
    branches = firsts._jdf.queryExecution().optimizedPlan().toString().split("Join LeftOuter")
    assert len(branches) == 3 and sum("Window " in b for b in branches) == 1
