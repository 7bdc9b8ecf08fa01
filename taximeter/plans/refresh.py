"""Refreshing the marts, exporting them, and the end-to-end run.

``run_all`` is the whole batch flow over one landing: staging, fact load,
mart refresh, quality report and CSV exports. Every write is keyed or lands in
a new folder, so running it again on the same input leaves every output as it
was (the second fact load inserts nothing, upserts rewrite equal rows).
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taximeter.operators import marts, quality
from taximeter.plans.concurrent import run_all_at_once
from taximeter.plans.loading import fact_table, load_facts, seed_facts
from taximeter.plans.staging import read_staging, write_staging
from taximeter.schemas import MART_KEYS, MART_NAMES, MART_SCHEMAS
from taximeter.sinks.exports import EXPORT_ORDER, write_csv, write_report
from taximeter.sinks.store import Folder, KeyedTable, SegmentedTable


def mart_table(spark: SparkSession, root: str, name: str) -> KeyedTable:
    return KeyedTable(spark, f"{root.rstrip('/')}/{name}", MART_KEYS[name], MART_SCHEMAS[name])


def refresh_marts(spark: SparkSession, staged: DataFrame, root: str) -> DataFrame:
    """Build the five marts from staging and upsert each into its keyed table.

    Returns one row per mart: its name, the rows built and its key columns.
    Each build is written to a new version before anything reads it back, so
    no table is overwritten while the job reads it.
    """
    builds = marts.build_marts(staged)
    upserts = {name: (lambda n=name: mart_table(spark, root, n).upsert(builds[n])) for name in builds}
    done = run_all_at_once(upserts)
    rows = [(name, done[name][1], ",".join(MART_KEYS[name])) for name in builds]
    return spark.createDataFrame(rows, "mart string, row_count bigint, key_columns string")


def stage_and_refresh(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """Write staging once under ``root``, then refresh the five marts from it.

    Staging is read back from Parquet, so the five mart builds scan the typed,
    deduplicated rows instead of repeating the deduplication shuffle.
    """
    write_staging(records, f"{root.rstrip('/')}/staging")
    staged = read_staging(spark, f"{root.rstrip('/')}/staging")
    return refresh_marts(spark, staged, f"{root.rstrip('/')}/marts")


def export_marts(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write each stored mart as one ordered CSV with a header; count the rows written."""
    def export(name: str) -> int:
        stored = mart_table(spark, root, name).read()
        if stored is None:
            raise FileNotFoundError(f"mart {name} has not been built under {root}")
        stored = stored.select(*MART_SCHEMAS[name].fieldNames())
        write_csv(stored, out, name, EXPORT_ORDER[name])
        return stored.count()

    written = run_all_at_once({name: (lambda n=name: export(n)) for name in MART_NAMES})
    return spark.createDataFrame([(n, written[n]) for n in MART_NAMES], "mart string, rows_written bigint")


def quality_bounds(runs: DataFrame, first_run: int = 1) -> tuple[Column, Column]:
    """The trip window the first (full) fetch run asked for, as scalar columns."""
    window = runs.where(F.col("run_id") == first_run).select(
        F.struct("window_start", "window_end").alias("w")
    ).scalar()
    return window.getField("window_start"), window.getField("window_end")


@dataclass(frozen=True)
class RunAllPaths:
    root: str

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"

    @property
    def fact(self) -> str:
        return f"{self.root}/fact_trips"

    @property
    def marts(self) -> str:
        return f"{self.root}/marts"

    @property
    def outputs(self) -> str:
        return f"{self.root}/outputs"

    def exports(self, attempt: int) -> str:
        return f"{self.outputs}/run{attempt:04d}/exports"

    def reports(self, attempt: int) -> str:
        return f"{self.outputs}/run{attempt:04d}/quality"


RUN_LOG = "run bigint, started_at timestamp_ntz, stage string, rows_in bigint, rows_out bigint, seconds double, latest_start timestamp_ntz"


class StageClock:
    """The stages of one run: the rows that went into and came out of each, and how long it took."""

    def __init__(self) -> None:
        self.started_at, self.mark, self.stages = datetime.now(), time.monotonic(), []

    def finish(self, stage: str, rows_in: int, rows_out: int) -> None:
        now = time.monotonic()
        self.stages.append((stage, rows_in, rows_out, now - self.mark))
        self.mark = now


def run_log(spark: SparkSession, root: str) -> SegmentedTable:
    """The log of all full runs under ``root``, five rows for each."""
    return SegmentedTable(spark, f"{root.rstrip('/')}/run_log", ["run", "stage"], RUN_LOG)


def run_all(
    spark: SparkSession,
    records: DataFrame,
    stored: DataFrame,
    runs: DataFrame,
    root: str,
    generated_at: datetime,
) -> DataFrame:
    """Stage, load facts, refresh marts, write the quality report and the CSVs.

    A failed quality check is reported, never raised. Exports and reports of a
    rerun go to the next numbered folder; their content is the same. Every run
    adds its stages to the run log, with the counts that the writes observed.
    """
    paths, clock = RunAllPaths(root.rstrip("/")), StageClock()
    counts = write_staging(records, paths.staging)
    staged = read_staging(spark, paths.staging)
    clock.finish("staging", counts.rows_read, counts.rows_kept)

    facts = fact_table(spark, paths.fact)
    seed_facts(facts, stored)
    loaded = load_facts(facts, staged)
    clock.finish("fact_load", counts.rows_kept, loaded.inserted)

    built = {row["mart"]: row["row_count"] for row in refresh_marts(spark, staged, paths.marts).collect()}
    clock.finish("marts", counts.rows_kept, sum(built.values()))

    # An attempt that stopped anywhere in its outputs has left its folder, so this one takes the next.
    attempt = len(Folder(spark, paths.outputs).names()) + 1
    start, end = quality_bounds(runs)
    measures = quality.quality_measures(staged)
    write_report(quality.report_document(measures, start, end, generated_at), paths.reports(attempt))
    clock.finish("quality", counts.rows_kept, len(quality.CHECK_NAMES))
    exported = export_marts(spark, paths.marts, paths.exports(attempt)).collect()
    clock.finish("export", sum(built.values()), sum(row["rows_written"] for row in exported))

    log = run_log(spark, root)
    run = log.next_number()
    rows = [(run, clock.started_at, *stage, counts.latest_start) for stage in clock.stages]
    log.write_segment(spark.createDataFrame(rows, RUN_LOG).coalesce(1), run)

    summary = {**counts.as_row(), "facts_inserted": loaded.inserted, "null_id_rows": loaded.null_id_rows}
    return spark.createDataFrame(
        [summary],
        "rows_read bigint, duplicates_removed bigint, rows_kept bigint, outliers_flagged bigint, "
        "facts_inserted bigint, null_id_rows bigint",
    )
