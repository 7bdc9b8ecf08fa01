"""Runnable jobs, one per result the library offers, each taking (spark, folder).

``folder`` holds the landed tables (``trip_records.parquet``,
``stored_trips.parquet``, ``fetch_runs.parquet``). A job that must write
(staging, keyed marts, exports, loads) writes under a fresh folder below the
session's checkpoint root and returns what it wrote, read back.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taximeter.operators import analysis, dashboards, dictionary, feed, fleet, marts, metrics, quality, reconciliation
from taximeter.operators.staging import load_counts as count_load
from taximeter.operators.staging import stage_trips as stage
from taximeter.plans import loading, refresh, reload, star
from taximeter.plans.staging import read_staging, write_staging
from taximeter.schemas import FACT_COLUMNS, MART_KEYS, MART_SCHEMAS, STAGING_SCHEMA
from taximeter.session import fresh_folder
from taximeter.sinks import jdbc
from taximeter.sinks.dated import DatedTable
from taximeter.sinks.exports import write_report
from taximeter.sinks.store import KeyedTable, VersionedTable
from taximeter.sources import landing, tables

# Reports carry this time so that reruns write identical files.
REPORT_TIME = datetime(2026, 5, 15, 0, 0, 0)


def staged(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows computed from the landed records (a lazy plan, nothing written)."""
    return stage(tables.trip_records(spark, folder))


def staged_once(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows written once, for jobs that read them more than once."""
    table = VersionedTable(spark, fresh_folder(spark, "staged-once"), STAGING_SCHEMA)
    table.write_version(staged(spark, folder))
    return table.read()


def _keyed_mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    build = marts.MART_BUILDERS[name](staged(spark, folder))
    table = KeyedTable(spark, fresh_folder(spark, name), MART_KEYS[name], MART_SCHEMAS[name])
    table.upsert(build)
    return table.read().select(*MART_SCHEMAS[name].fieldNames())


def stage_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Write staging partitioned by trip_date and return it, read back."""
    target = fresh_folder(spark, "staging")
    write_staging(tables.trip_records(spark, folder), target)
    return read_staging(spark, target)


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    records = tables.trip_records(spark, folder)
    return count_load(records, stage(records))


def daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return _keyed_mart(spark, folder, "daily_kpis")


def hourly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return _keyed_mart(spark, folder, "hourly_kpis")


def zone_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return _keyed_mart(spark, folder, "zone_kpis")


def zone_coords(spark: SparkSession, folder: str) -> DataFrame:
    return _keyed_mart(spark, folder, "zone_coords")


def payment_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return _keyed_mart(spark, folder, "payment_kpis")


def daily_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return marts.daily_outliers(staged(spark, folder))


# -- quality -------------------------------------------------------------------------
def _measures(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_measures(staged(spark, folder))


def check_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_nulls(_measures(spark, folder))


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_non_negative(_measures(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(_measures(spark, folder))


def check_temporal(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_temporal(_measures(spark, folder))


def check_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_outliers(_measures(spark, folder))


def check_totals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_totals(_measures(spark, folder))


def check_date_range(spark: SparkSession, folder: str) -> DataFrame:
    start, end = refresh.quality_bounds(tables.fetch_runs(spark, folder))
    return quality.check_date_range(_measures(spark, folder), start, end)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the seven checks in one scan, write the JSON report, return the verdicts."""
    start, end = refresh.quality_bounds(tables.fetch_runs(spark, folder))
    out = fresh_folder(spark, "quality")
    # The one-row measures are written once; the report and the verdicts both read them.
    measures = VersionedTable(spark, f"{out}/measures")
    measures.write_version(_measures(spark, folder))
    document = quality.report_document(measures.read(), start, end, REPORT_TIME)
    write_report(document, out)
    return quality.quality_report(measures.read(), start, end)


def surcharge_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return reconciliation.surcharge_mismatch(staged(spark, folder))


def surcharge_overshoot(spark: SparkSession, folder: str) -> DataFrame:
    return reconciliation.surcharge_overshoot(staged(spark, folder))


def residual_top10(spark: SparkSession, folder: str) -> DataFrame:
    return reconciliation.residual_top10(staged(spark, folder))


# -- metrics ---------------------------------------------------------------------------
def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.total_revenue(staged(spark, folder))


def total_trips(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.total_trips(staged(spark, folder))


def avg_fare(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.avg_fare(staged(spark, folder))


def active_taxis(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.active_taxis(staged(spark, folder))


def total_tips(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.total_tips(staged(spark, folder))


def outlier_rate(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.outlier_rate(staged(spark, folder))


def trips_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.trips_by_hour(marts.hourly_kpis(staged(spark, folder)))


def trips_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.trips_by_weekday(marts.hourly_kpis(staged(spark, folder)))


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.payment_mix(marts.payment_kpis(staged(spark, folder)))


def revenue_by_company(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.revenue_by_company(marts.payment_kpis(staged(spark, folder)))


def revenue_by_pickup(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.revenue_by_pickup(marts.zone_kpis(staged(spark, folder)))


def trips_by_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.trips_by_dropoff(marts.zone_kpis(staged(spark, folder)))


# -- dashboards --------------------------------------------------------------------------
def scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.scorecard(staged(spark, folder))


def daily_series(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.daily_series(staged(spark, folder))


def revenue_components(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.revenue_components(marts.daily_kpis(staged(spark, folder)))


def revenue_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.revenue_drivers(marts.daily_kpis(staged(spark, folder)))


def demand_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.demand_heatmap(marts.hourly_kpis(staged(spark, folder)))


def company_payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.company_payment_mix(marts.payment_kpis(staged(spark, folder)))


def zone_map(spark: SparkSession, folder: str) -> DataFrame:
    trips = staged_once(spark, folder)
    return dashboards.zone_map(marts.zone_kpis(trips), marts.zone_coords(trips))


def zone_balance(spark: SparkSession, folder: str) -> DataFrame:
    return dashboards.zone_balance(marts.zone_kpis(staged(spark, folder)))


def zone_geo_join(spark: SparkSession, folder: str) -> DataFrame:
    trips = staged_once(spark, folder)
    return dashboards.zone_geo_join(marts.zone_kpis(trips), marts.zone_coords(trips))


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    trips = staged(spark, folder)
    return dashboards.mart_reconciliation(marts.daily_kpis(trips), marts.hourly_kpis(trips))


# -- analyses ----------------------------------------------------------------------------
def taxi_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.taxi_daily_activity(staged(spark, folder))


def approx_active_taxis(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.approx_active_taxis(staged(spark, folder))


def fare_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.fare_percentiles(staged(spark, folder))


def fare_regression(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.fare_regression(staged(spark, folder))


def company_variants(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.company_variants(staged(spark, folder))


def complete_window(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.complete_window(staged(spark, folder))


def revenue_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose revenue falls more than 20% below the mean of the seven days before."""
    return analysis.revenue_alerts(marts.daily_kpis(staged(spark, folder)))


def statistical_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that are unusual by the spread of all trips, beside the fixed outlier rules."""
    return analysis.statistical_outliers(staged_once(spark, folder))


def empty_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Where taxis go without a passenger between two trips."""
    return fleet.empty_moves(staged(spark, folder))


def idle_taxis(spark: SparkSession, folder: str) -> DataFrame:
    """Taxis on duty and taxis without a passenger, hour by hour."""
    return fleet.idle_taxis(staged_once(spark, folder))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected trips per pickup area and hour of the last week, beside the real ones."""
    return fleet.demand_forecast(staged_once(spark, folder))


def data_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Type, meaning, missing values, distinct values and range of every column of the fact table."""
    return dictionary.data_dictionary(_loaded_facts(spark, folder).read())


def trip_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each trip as the feed revised it."""
    return feed.trip_history(tables.trip_records(spark, folder))


def revised_trips(spark: SparkSession, folder: str) -> DataFrame:
    return feed.revised_trips(tables.trip_records(spark, folder))


def run_delivery_profile(spark: SparkSession, folder: str) -> DataFrame:
    return feed.run_delivery_profile(tables.trip_records(spark, folder), tables.fetch_runs(spark, folder))


def reject_invalid_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejected records with their rule to a quarantine table; return it."""
    rejected = feed.reject_invalid_records(tables.trip_records(spark, folder))
    quarantine = VersionedTable(spark, fresh_folder(spark, "quarantine"))
    quarantine.write_version(rejected)
    return quarantine.read()


# -- loads -------------------------------------------------------------------------------
def load_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the fact table with stored trips, insert new staged trips, return the table."""
    return _loaded_facts(spark, folder).read()


def _loaded_facts(spark: SparkSession, folder: str) -> DatedTable:
    table = loading.fact_table(spark, fresh_folder(spark, "fact_trips"))
    loading.seed_facts(table, tables.stored_trips(spark, folder))
    loading.load_facts(table, stage_trips(spark, folder))
    return table


# The period that is corrected when none is given, both ends inclusive.
RELOADED = (datetime(2026, 4, 1), datetime(2026, 4, 14, 23, 59, 59))


def reload_window(spark: SparkSession, folder: str, start: datetime = RELOADED[0], end: datetime = RELOADED[1]) -> DataFrame:
    """Load the facts, then correct the trips of a period from their latest records; return the facts."""
    facts = _loaded_facts(spark, folder)
    marts_root = fresh_folder(spark, "marts")
    mart = lambda name: refresh.mart_table(spark, marts_root, name)
    loading.refresh_dated_marts(facts, mart)
    reload.reload_window(facts, tables.trip_records(spark, folder), start, end, mart)
    return facts.read()


def star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Split the fact table into trips with keys and five dimensions; return them joined again."""
    schema = star.StarSchema(spark, fresh_folder(spark, "star"))
    schema.load(_loaded_facts(spark, folder).read())
    return schema.read()


def stored_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return loading.stored_key_conflicts(tables.stored_trips(spark, folder), staged(spark, folder))


def _incremental(spark: SparkSession, folder: str, refresh_marts: bool = True) -> loading.IncrementalLoad:
    load = loading.IncrementalLoad(
        spark,
        tables.trip_records(spark, folder),
        tables.fetch_runs(spark, folder),
        tables.stored_trips(spark, folder),
        fresh_folder(spark, "incremental"),
        refresh_marts=refresh_marts,
    )
    load.run()
    return load


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    return _incremental(spark, folder).facts()


def run_bookmarks(spark: SparkSession, folder: str) -> DataFrame:
    reports = _incremental(spark, folder, refresh_marts=False).reports()
    return spark.createDataFrame([r.__dict__ for r in reports], loading.PROGRESS_SCHEMA)


def fact_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return marts.daily_kpis(_incremental(spark, folder, refresh_marts=False).facts())


def fact_hourly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly summary over the fact table left by the incremental load."""
    return marts.hourly_kpis(_incremental(spark, folder, refresh_marts=False).facts())


def incremental_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Check the marts kept by the incremental load against a rebuild from its facts.

    The load refreshes only the dates each run touched; after the last run
    every mart must equal the same mart built from the whole fact table.
    """
    load = _incremental(spark, folder)
    facts = load.facts()
    checks = [
        quality.table_agreement(name, load.mart(name).read(), build(facts), MART_KEYS[name])
        for name, build in marts.MART_BUILDERS.items()
    ]
    out = checks[0]
    for more in checks[1:]:
        out = out.unionByName(more)
    return out


def lookback_losses(spark: SparkSession, folder: str) -> DataFrame:
    records = tables.trip_records(spark, folder)
    facts = _incremental(spark, folder, refresh_marts=False).facts()
    return loading.lookback_losses(records, tables.stored_trips(spark, folder), facts)


def incremental_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Run the incremental load in short sessions that each stop early, until done.

    Every session is a new loader that knows only what the previous ones left
    in the work folder.
    """
    workdir = fresh_folder(spark, "incremental-restart")
    args = (
        tables.trip_records(spark, folder),
        tables.fetch_runs(spark, folder),
        tables.stored_trips(spark, folder),
        workdir,
    )
    while loading.IncrementalLoad(spark, *args).run(max_runs=5):
        pass
    return loading.IncrementalLoad(spark, *args).facts()


def upsert_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    table = KeyedTable(spark, fresh_folder(spark, "daily_by_run"), MART_KEYS["daily_kpis"], MART_SCHEMAS["daily_kpis"])
    loading.upsert_daily_by_run(
        tables.trip_records(spark, folder),
        tables.fetch_runs(spark, folder),
        table,
        fresh_folder(spark, "daily-builds"),
    )
    return table.read().select(*MART_SCHEMAS["daily_kpis"].fieldNames())


def refresh_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Stage once, then build and upsert the five keyed marts from staging."""
    return refresh.stage_and_refresh(spark, tables.trip_records(spark, folder), fresh_folder(spark, "marts"))


def export_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the marts, then export each stored mart as one ordered CSV file."""
    root = fresh_folder(spark, "marts")
    refresh.stage_and_refresh(spark, tables.trip_records(spark, folder), root)
    return refresh.export_marts(spark, f"{root}/marts", fresh_folder(spark, "exports"))


def _full_run(spark: SparkSession, folder: str, root: str) -> DataFrame:
    landed = [read(spark, folder) for read in (tables.trip_records, tables.stored_trips, tables.fetch_runs)]
    return refresh.run_all(spark, *landed, root, REPORT_TIME)


def run_all(spark: SparkSession, folder: str) -> DataFrame:
    return _full_run(spark, folder, fresh_folder(spark, "run-all"))


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Do one full run and return its log: the rows in and out of every stage, and its seconds."""
    root = fresh_folder(spark, "run-all")
    _full_run(spark, folder, root)
    return refresh.run_log(spark, root).read().select("stage", "rows_in", "rows_out", "seconds", "latest_start")


# -- sources and sinks -----------------------------------------------------------------
def raw_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land every record as JSON Lines per run and page, then read the landing back."""
    target = fresh_folder(spark, "landing")
    landing.land_records(tables.trip_records(spark, folder), target)
    return landing.read_landing(spark, target)


def jdbc_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily_kpis to an in-process Derby database in batches and read it back.

    The in-memory database lives in this JVM, so this job suits local mode; on a
    cluster pass a shared database URL to ``sinks.jdbc``.
    """
    url = f"jdbc:derby:memory:taximeter_{uuid.uuid4().hex};create=true"
    schema = MART_SCHEMAS["daily_kpis"]
    jdbc.create_keyed_table(spark, url, "daily_kpis", schema, MART_KEYS["daily_kpis"])
    jdbc.write_table(marts.daily_kpis(staged(spark, folder)), url, "daily_kpis")
    back = jdbc.read_table(spark, url, "daily_kpis")
    return back.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
