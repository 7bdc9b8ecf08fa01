"""Reloading a period, migrating older tables, the star schema and the run log, on made-up records."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from taximeter import jobs
from taximeter.operators import marts, sql
from taximeter.operators.staging import stage_trips
from taximeter.plans import loading, migration, refresh, reload, star
from taximeter.plans.staging import read_counts, write_staging
from taximeter.schemas import FACT_COLUMNS
from taximeter.sources import tables
from tests.records import records
from tests.support import data_dir, diff, duckdb_rows, spark_rows

START, END = datetime(2026, 4, 1), datetime(2026, 4, 14, 23, 59, 59)


def at(day: str, **fields) -> dict:
    return {"trip_start_timestamp": f"{day}T10:00:00", "trip_end_timestamp": f"{day}T10:10:00", **fields}


@pytest.fixture()
def facts(spark, scratch):
    """Trips of four days; a and b are revised later, b into the window and c out of it."""
    first = records(
        spark,
        at("2026-04-02", trip_id="a"),
        at("2026-03-20", trip_id="b"),
        at("2026-04-03", trip_id="c"),
        at("2026-03-21", trip_id="d"),
        at("2026-04-04", trip_id="e"),
    )
    table = loading.fact_table(spark, f"{scratch}/facts")
    loading.load_facts(table, stage_trips(first))
    return table


def test_a_reload_compares_only_the_trips_it_was_given(spark, facts):
    busy = [at("2026-04-02", trip_id=f"other {i}") for i in range(20)]
    facts.merge(loading.fact_rows(stage_trips(records(spark, *busy))))
    latest = facts.read().where("trip_id = 'a'")
    assert [r["trip_id"] for r in reload.stored_versions(facts, latest).collect()] == ["a"]


def test_missing_distances_of_an_older_table_are_no_outliers(spark, scratch):
    source = [c for c in FACT_COLUMNS if c in loading.SOURCE_COLUMNS]
    trips = stage_trips(records(spark, {"trip_id": "a", "trip_miles": None}, {"trip_id": "b", "trip_miles": "101"})).select(*source)
    older = trips.withColumn("trip_miles", F.coalesce("trip_miles", F.lit(float("nan")))).select(*reversed(source), F.lit(1).alias("loaded_by"))
    older.withColumn("trip_seconds", F.col("trip_seconds").cast("bigint")).write.parquet(f"{scratch}/older")
    new = migration.migrate_facts(spark, f"{scratch}/older", f"{scratch}/new")
    assert new.read().columns == FACT_COLUMNS
    assert {r["trip_id"]: (r["trip_miles"], r["is_outlier"]) for r in new.read().collect()} == {"a": (None, 0), "b": (101.0, 1)}
    names = new.log.names()
    assert migration.migrate_facts(spark, new.path, f"{scratch}/unused").path == new.path
    assert migration.migrate_facts(spark, f"{scratch}/older", f"{scratch}/new").log.names() == names


def test_star_keys_are_shared_by_equal_values_and_last(spark, scratch):
    trips = [{"trip_id": "a"}, {"trip_id": "b", "company": None}, {"trip_id": "c", "company": "fleet a", "pickup_community_area": "32"}]
    schema = star.StarSchema(spark, f"{scratch}/star")
    schema.load(stage_trips(records(spark, *trips)).select(*FACT_COLUMNS))
    first = {r["trip_id"]: r for r in schema.read().collect()}
    assert len({r["company_key"] for r in first.values()}) == 3 and None not in {r["company_key"] for r in first.values()}
    assert first["c"]["pickup_area_key"] == first["a"]["dropoff_area_key"] != first["a"]["pickup_area_key"]
    schema.load(stage_trips(records(spark, *trips, {"trip_id": "d", "company": "New"}, {"trip_id": "e", "company": None})).select(*FACT_COLUMNS))
    second = {r["trip_id"]: r for r in schema.read().collect()}
    assert all(second[t] == first[t] for t in first) and len(second) == 5
    assert second["e"]["company_key"] == first["b"]["company_key"]
    assert second["d"]["company_key"] not in {r["company_key"] for r in first.values()}


def test_the_star_schema_loses_no_fact(spark):
    folder = data_dir("odd")
    joined = jobs.star_schema(spark, folder)
    values = [c for c in joined.columns if not c.endswith("_key")]
    _, want = duckdb_rows(folder, f"SELECT {', '.join(values)} FROM ({sql.statement('load_fact_table')})")
    assert not diff(spark_rows(joined.select(*values)), want)


def test_every_full_run_is_logged(spark, scratch):
    folder = data_dir("sf0.001")
    landed = [read(spark, folder) for read in (tables.trip_records, tables.stored_trips, tables.fetch_runs)]
    summaries = [refresh.run_all(spark, *landed, scratch, jobs.REPORT_TIME).first() for _ in range(2)]
    log = {(r["run"], r["stage"]): r for r in refresh.run_log(spark, scratch).read().collect()}
    assert sorted({run for run, _ in log}) == [1, 2] and len(log) == 10
    for run, summary in enumerate(summaries, 1):
        rows = {stage: (r["rows_in"], r["rows_out"]) for (n, stage), r in log.items() if n == run}
        kept, built = summary["rows_kept"], rows["marts"][1]
        assert rows["staging"] == (summary["rows_read"], kept) and rows["fact_load"] == (kept, summary["facts_inserted"])
        assert rows["quality"] == (kept, 7) and rows["export"] == (built, built)
    assert all(r["seconds"] >= 0 for r in log.values()) and summaries[1]["facts_inserted"] == 0
    latest = stage_trips(landed[0]).agg(F.max("trip_start_timestamp")).first()[0]
    assert {r["latest_start"] for r in log.values()} == {latest}


def test_counts_and_trips_without_an_id_are_kept(spark, scratch):
    write_staging(records(spark, {"trip_id": "a"}, {"trip_id": "a"}, {"trip_id": None, "fare": "-1"}), f"{scratch}/staging")
    assert read_counts(spark, f"{scratch}/staging") == {"rows_read": 3, "duplicates_removed": 1, "rows_kept": 2, "outliers_flagged": 1}
    table = loading.fact_table(spark, f"{scratch}/facts")
    staged = loading.VersionedTable(spark, f"{scratch}/staging", loading.STAGING_SCHEMA).read()
    assert loading.load_facts(table, staged).null_id_rows == 1
    assert [str(r["fare"]) for r in loading.without_id(table).read().collect()] == ["-1.00"]
