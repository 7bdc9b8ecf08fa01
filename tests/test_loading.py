"""Keyed writes and loads: first write wins, upserts replace, reruns add nothing.

The incremental load is checked against a plain Python replay of its rules
over the per-run staged rows.
"""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from taximeter import jobs
from taximeter.operators.staging import stage_trips
from taximeter.plans import loading
from taximeter.schemas import FACT_COLUMNS
from taximeter.sinks.store import KeyedTable
from taximeter.sources import tables
from tests.records import records
from tests.support import data_dir, diff, spark_rows


def test_upsert_replaces_given_keys_and_keeps_the_rest(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ["k"])
    table.upsert(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"))
    _, built = table.upsert(spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string"))
    assert built == 2
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (2, "B"), (3, "C")]


def test_fact_load_keeps_first_write_and_reruns_add_nothing(spark, scratch):
    stored = stage_trips(records(spark, {"trip_id": "a", "fare": "10"})).select(
        *[c for c in FACT_COLUMNS if c in loading.SOURCE_COLUMNS]
    )
    table = loading.fact_table(spark, f"{scratch}/fact")
    loading.seed_facts(table, stored)
    incoming = stage_trips(
        records(spark, {"trip_id": "a", "fare": "99"}, {"trip_id": "b"}, {"trip_id": None, "page": 2})
    )
    first = loading.load_facts(table, incoming)
    assert (first.inserted, first.null_id_rows) == (1, 1)
    again = loading.load_facts(table, incoming)
    assert again.inserted == 0
    fares = {r["trip_id"]: str(r["fare"]) for r in table.read().collect()}
    assert fares == {"a": "10.00", "b": "12.25"}


def replay_incremental(spark, folder):
    """The incremental rules replayed in Python over each run's staged rows."""
    recs = tables.trip_records(spark, folder)
    runs = tables.fetch_runs(spark, folder).orderBy("run_id").collect()
    stored = tables.stored_trips(spark, folder)
    staged = loading.stage_each_run(recs).select("run_id", "trip_id", "trip_start_timestamp").collect()
    by_run: dict[int, list] = {}
    for row in staged:
        by_run.setdefault(row["run_id"], []).append(row)
    keys = {r["trip_id"] for r in stored.select("trip_id").collect()}
    bookmark = stored.agg(F.max("trip_start_timestamp")).first()[0]
    inserted_ids, reports = set(), []
    for run in runs:
        rows = by_run.get(run["run_id"], [])
        lower = None
        if run["run_mode"] != "full":
            lower = bookmark - timedelta(days=run["lookback_days"])
            rows = [r for r in rows if r["trip_start_timestamp"] is not None and r["trip_start_timestamp"] >= lower]
        before = bookmark
        added = 0
        for r in rows:
            if r["trip_id"] is not None and r["trip_id"] not in keys:
                keys.add(r["trip_id"])
                inserted_ids.add(r["trip_id"])
                added += 1
                if r["trip_start_timestamp"] is not None and r["trip_start_timestamp"] > bookmark:
                    bookmark = r["trip_start_timestamp"]
        reports.append((run["run_id"], before, lower, len(by_run.get(run["run_id"], [])), added, bookmark))
    return keys, inserted_ids, reports


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_incremental_load_matches_a_replay(spark, scale):
    folder = data_dir(scale)
    keys, _, reports = replay_incremental(spark, folder)
    facts = jobs.incremental_load(spark, folder)
    assert facts.columns == FACT_COLUMNS
    got = [r["trip_id"] for r in facts.select("trip_id").collect()]
    assert len(got) == len(set(got)) == len(keys)
    assert set(got) == keys
    bookmarks = [tuple(r) for r in jobs.run_bookmarks(spark, folder).orderBy("run_id").collect()]
    assert bookmarks == reports


def test_restarted_load_equals_one_uninterrupted_run(spark):
    folder = data_dir("sf0.001")
    assert not diff(spark_rows(jobs.incremental_restart(spark, folder)), spark_rows(jobs.incremental_load(spark, folder)))


def test_stored_rows_never_change(spark):
    folder = data_dir("odd")
    stored = loading.stored_as_facts(tables.stored_trips(spark, folder))
    facts = jobs.incremental_load(spark, folder)
    assert stored.exceptAll(facts).isEmpty()


def test_lookback_losses_are_the_missing_trips(spark):
    folder = data_dir("odd")
    _, inserted, _ = replay_incremental(spark, folder)
    staged = {r[0] for r in stage_trips(tables.trip_records(spark, folder)).select("trip_id").collect() if r[0]}
    stored = {r[0] for r in tables.stored_trips(spark, folder).select("trip_id").collect()}
    lost = jobs.lookback_losses(spark, folder).collect()
    assert {r["trip_id"] for r in lost} == staged - stored - inserted
    assert {r["reason"] for r in lost} <= {"null_start", "before_lookback"}
    first_runs: dict = {}
    for r in tables.trip_records(spark, folder).select("trip_id", "run_id").collect():
        if r[0] is not None:
            first_runs[r[0]] = min(first_runs.get(r[0], r[1]), r[1])
    assert all(r["first_run"] == first_runs[r["trip_id"]] for r in lost)


def test_fact_daily_kpis_summarises_the_loaded_facts(spark):
    from taximeter.operators import marts

    folder = data_dir("sf0.001")
    want = marts.daily_kpis(jobs.incremental_load(spark, folder))
    assert not diff(spark_rows(jobs.fact_daily_kpis(spark, folder)), spark_rows(want))


def test_incremental_marts_equal_a_full_rebuild(spark):
    rows = jobs.incremental_marts(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 5 and all(r["agrees"] for r in rows), rows


def test_runs_landing_between_sessions_are_staged_later(spark, scratch):
    folder = data_dir("sf0.001")
    recs = tables.trip_records(spark, folder)
    runs = tables.fetch_runs(spark, folder)
    stored = tables.stored_trips(spark, folder)
    work = f"{scratch}/inc"
    # Day one: only the first five runs have landed, and the run table knows only them.
    early = loading.IncrementalLoad(spark, recs.where("run_id <= 5"), runs.where("run_id <= 5"), stored, work)
    assert len(early.run()) == 5
    later = loading.IncrementalLoad(spark, recs, runs, stored, work)
    assert [r.run_id for r in later.run()] == list(range(6, 17))
    assert not diff(spark_rows(later.facts()), spark_rows(jobs.incremental_load(spark, folder)))
    assert sorted(loading.IncrementalLoad(spark, recs, runs, stored, work).staged_index()) == [1, 2]


def test_new_staging_replaces_the_old_for_readers(spark, scratch):
    import os

    from taximeter.plans.staging import read_staging, write_staging

    target = f"{scratch}/staging"
    first = write_staging(records(spark, {"trip_id": "a"}, {"trip_id": "a", "pos": 5}), target)
    assert (first.rows_read, first.rows_kept, first.duplicates_removed) == (2, 1, 1)
    write_staging(records(spark, {"trip_id": "b"}, {"trip_id": "c", "fare": "-1"}), target)
    assert sorted(r["trip_id"] for r in read_staging(spark, target).collect()) == ["b", "c"]
    version = [d for d in os.listdir(target) if d.startswith("v000002")][0]
    assert any(d.startswith("trip_date=") for d in os.listdir(f"{target}/{version}"))
