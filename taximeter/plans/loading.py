"""Loading the fact table: first write wins, reruns add nothing.

``load_facts`` is the one-shot load: stored trips seed the table, then staged
trips whose id is not stored yet are appended. ``IncrementalLoad`` loads the
fetch runs one after another from a bookmark, keeps durable progress after
every run and resumes at the first unfinished run after any stop.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taximeter.operators import marts
from taximeter.plans.zone_sums import ZoneSums
from taximeter.operators.staging import stage_trips, with_derived
from taximeter.plans.concurrent import run_all_at_once
from taximeter.schemas import (
    DOUBLE_FIELDS,
    FACT_COLUMNS,
    FACT_KEY,
    FACT_SCHEMA,
    MART_KEYS,
    MART_SCHEMAS,
    SOURCE_COLUMNS,
    STAGING_COLUMNS,
    STAGING_SCHEMA,
    TRIP_SOURCE_SCHEMA,
)
from taximeter.sinks.dated import NO_DATE, DatedTable
from taximeter.sinks.store import KeyedTable, ProgressLog, SegmentedTable, VersionedTable


def typed_facts() -> list[Column]:
    """The fact columns in order, cast to the fact table's types."""
    return [F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA]


def number_or_null(name: str) -> Column:
    """A double column with NaN as null, so that a missing value passes no comparison."""
    value = F.col(name).cast("double")
    return F.when(~F.isnan(value), value).alias(name)


def stored_as_facts(stored: DataFrame) -> DataFrame:
    """Stored trips in fact layout, with derived columns computed by the staging rules.

    Works for any column order and numeric types. NaN becomes null before the
    derived columns are computed.
    """
    source = [number_or_null(f.name) if f.name in DOUBLE_FIELDS else F.col(f.name).cast(f.dataType).alias(f.name) for f in TRIP_SOURCE_SCHEMA]
    return with_derived(stored.select(*source)).select(*typed_facts())


def fact_rows(staged: DataFrame) -> DataFrame:
    """Staged rows in fact layout and types; rows with a NULL trip id are set aside."""
    return staged.where(F.col("trip_id").isNotNull()).select(*typed_facts())


def fact_table(spark: SparkSession, path: str) -> DatedTable:
    return DatedTable(spark, path, FACT_SCHEMA)


def seed_facts(table: DatedTable, stored: DataFrame) -> None:
    """Create the fact table from stored trips if it does not exist; else keep it."""
    if not table.exists():
        table.commit(stored_as_facts(stored), "stored trips")


@dataclass(frozen=True)
class LoadResult:
    inserted: int
    null_id_rows: int


def without_id(table: DatedTable) -> VersionedTable:
    """The staged rows that the last load set aside because they have no trip id."""
    return VersionedTable(table.spark, f"{table.path}/no_trip_id", STAGING_SCHEMA)


def load_facts(table: DatedTable, staged: DataFrame) -> LoadResult:
    """Insert the trips of a written staging table whose id is not stored yet.

    Loading the same input again inserts nothing. Rows without a trip id are
    written to a table of their own and counted.
    """
    rows = [F.count(F.lit(1)).alias("rows")]
    _, aside = without_id(table).write_version(staged.where(F.col("trip_id").isNull()), metrics=rows)
    written = table.merge(fact_rows(staged), metrics=rows, by_date=True)
    return LoadResult(inserted=int(written.metrics["rows"]), null_id_rows=int(aside["rows"]))


def stored_key_conflicts(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Incoming trips whose id is already stored; the load keeps the stored row.

    ``same_values`` compares the 19 typed source columns, NULL matching NULL.
    """
    s = stored.select(*SOURCE_COLUMNS).alias("s")
    i = staged.select(*SOURCE_COLUMNS).alias("i")
    same = F.lit(True)
    for c in SOURCE_COLUMNS:
        same = same & F.col(f"s.{c}").eqNullSafe(F.col(f"i.{c}"))
    return s.join(i, F.col("s.trip_id") == F.col("i.trip_id"), "inner").select(
        F.col("s.trip_id").alias("trip_id"),
        F.col("s.trip_start_timestamp").alias("stored_start"),
        F.col("i.trip_start_timestamp").alias("incoming_start"),
        F.col("s.fare").alias("stored_fare"),
        F.col("i.fare").alias("incoming_fare"),
        same.alias("same_values"),
    )


def stage_each_run(records: DataFrame) -> DataFrame:
    """Stage every run on its own in one pass: first record per (run, trip)."""
    return stage_trips(records, within=["run_id"]).select(*STAGING_COLUMNS, "run_id")


def ntz(value: datetime) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


STAGED_RUNS = T.StructType([*STAGING_SCHEMA, T.StructField("run_id", T.LongType())])


@dataclass(frozen=True)
class RunReport:
    run_id: int
    bookmark_before: datetime | None
    lower_bound: datetime | None
    staged_rows: int
    inserted_rows: int
    bookmark_after: datetime | None

    TIMES: ClassVar = ("bookmark_before", "lower_bound", "bookmark_after")


def refresh_dated_marts(facts: DatedTable, mart: Callable[[str], KeyedTable], dates: Iterable[str] | None = None) -> None:
    """Recompute the marts that are kept by date, for some dates or for all.

    Only the facts of those dates are read. What a mart holds for them is
    replaced, so a date or company without any trips left disappears.
    """
    dates = None if dates is None else sorted(set(dates) - {NO_DATE})
    rows = facts.read(dates)
    part = F.lit(True) if dates is None else F.col("trip_date").cast("string").isin(dates)
    run_all_at_once({name: (lambda n=name: mart(n).replace_part(marts.MART_BUILDERS[n](rows), part)) for name in DATED_MARTS})


class IncrementalLoad:
    """Load fetch runs in order from a bookmark minus a lookback; restartable.

    Layout under ``workdir``: ``staged_runs`` (every run staged on its own,
    partitioned by run and date, one segment per pass, listed in ``staged_index``), ``fact`` (stored by date), ``marts``
    (five keyed tables) and ``progress`` (one committed entry per finished run,
    holding its report and the new bookmark). A run counts as finished only once
    its progress entry is committed, after its facts; a replay finds what the
    run inserted and inserts nothing twice. The marts are refreshed for the
    dates of all runs finished since the last refresh, once per session, and that
    refresh has its own log (``marts_progress``), so none is lost to a stop.
    """

    def __init__(
        self,
        spark: SparkSession,
        records: DataFrame,
        runs: DataFrame,
        stored: DataFrame,
        workdir: str,
        refresh_marts: bool = True,
    ):
        self.spark = spark
        self.records = records
        self.runs = runs
        self.stored = stored
        self.workdir = workdir.rstrip("/")
        self.refresh = refresh_marts
        self.fact = fact_table(spark, f"{self.workdir}/fact")
        self.progress = ProgressLog(spark, f"{self.workdir}/progress")
        self.marts_log = ProgressLog(spark, f"{self.workdir}/marts_progress")
        self.staged_runs = SegmentedTable(spark, f"{self.workdir}/staged_runs", ["run_id", "trip_id"])
        self.staged_log = ProgressLog(spark, f"{self.workdir}/staged_index")

    # -- durable state -------------------------------------------------------------
    def run_plan(self) -> list[dict]:
        """The fetch runs in run order (a small control table, one row per run)."""
        rows = self.runs.select("run_id", "run_mode", "lookback_days").orderBy("run_id").collect()
        return [r.asDict() for r in rows]

    def reports(self) -> list[RunReport]:
        """Reports of the finished runs, by run."""
        time = lambda value: value and datetime.fromisoformat(value)
        entries = [entry for _, entry in sorted(self.progress.entries().items())]
        return [RunReport(**{k: time(v) if k in RunReport.TIMES else v for k, v in e.items()}) for e in entries]

    def initial_bookmark(self) -> datetime | None:
        return self.stored.agg(F.max("trip_start_timestamp")).first()[0]

    def finished_runs(self) -> set[int]:
        return {r.run_id for r in self.reports()}

    # -- steps ---------------------------------------------------------------------
    def staged_index(self) -> dict[int, list[int]]:
        """Committed staging segments and the runs each holds.

        A segment counts only once its index entry is committed, so a segment
        cut off before its entry is ignored and its runs are staged again.
        """
        return {number: entry["runs"] for number, entry in self.staged_log.entries().items()}

    def prepare(self) -> list[RunReport]:
        """Seed the fact table and stage the runs not staged yet, in one pass.

        Runs whose records landed since the last session are staged into a new
        segment (partitioned by run and date); runs already staged are not read again.
        Returns the reports of the finished runs, and remembers the bookmark and
        per-run staged row counts for the runs still to load.
        """
        seed_facts(self.fact, self.stored)
        done = self.reports()
        finished = {r.run_id for r in done}
        index = self.staged_index()
        staged = {run for runs in index.values() for run in runs}
        wanted = [int(r["run_id"]) for r in self.run_plan() if int(r["run_id"]) not in finished | staged]
        if wanted:
            number = self.staged_runs.next_number()
            batch = self.records.where(F.col("run_id").isin(wanted))
            self.staged_runs.write_segment(stage_each_run(batch), number, partition_by=["run_id", "trip_date"])
            self.staged_log.record(number, {"runs": wanted})
            index[number] = wanted
        segments = self.staged_runs.segments()
        paths = [segments[n] for n in sorted(index)]
        # Each segment is its own partitioned root, so they are read one by one and unioned.
        parts = [self.spark.read.schema(STAGED_RUNS).parquet(p) for p in paths]
        self.staged_all = reduce(DataFrame.unionByName, parts) if parts else None
        counts = self.staged_all.groupBy("run_id").count().collect() if paths else []
        self.staged_counts = {r[0]: r[1] for r in counts}
        self.current_bookmark = done[-1].bookmark_after if done else self.initial_bookmark()
        return done

    def staged_run(self, run_id: int) -> DataFrame:
        """One run's staged rows; the run folders are picked by partition pruning."""
        return self.staged_all.where(F.col("run_id") == run_id).select(*STAGING_COLUMNS)

    def load_run(self, run: dict) -> RunReport:
        run_id = int(run["run_id"])
        before = self.current_bookmark
        staged = self.staged_run(run_id)
        lower = None
        kept = staged
        if run["run_mode"] != "full":
            start = F.col("trip_start_timestamp")
            kept = staged.where(start.isNotNull())
            if before is not None:
                lower = before - timedelta(days=int(run["lookback_days"] or 0))
                kept = kept.where(start >= ntz(lower))
        staged_rows = int(self.staged_counts.get(run_id, 0))
        metrics = [F.count(F.lit(1)).alias("rows"), F.max("trip_start_timestamp").alias("newest")]
        seen = self.fact.merge(fact_rows(kept), self.token(run_id), metrics=metrics, by_date=True).metrics
        if seen is None:  # written by an earlier attempt of this run
            seen = self.fact.written(self.token(run_id)).agg(*metrics).first()
        inserted, newest = int(seen["rows"]), seen["newest"]
        after = max([t for t in (before, newest) if t is not None], default=None)
        report = RunReport(run_id, before, lower, staged_rows, inserted, after)
        self.progress.record(run_id, report.__dict__)
        self.current_bookmark = after
        return report

    @staticmethod
    def token(run_id: int) -> str:
        """The name under which the fact table knows a run's insert."""
        return f"run {run_id}"

    def refresh_marts(self) -> int | None:
        """Refresh the marts with the runs finished since the last refresh.

        Dated marts are recomputed from the facts of the dates that those runs
        touched; no other date is read. The zone marts have no date: they keep
        sums that the new rows are added to (``ZoneSums``). The refresh is
        logged with the runs it covers, so the next session refreshes whatever a
        stop or a run registered late left pending, whatever its id. The first
        refresh builds every mart from the whole fact table. Returns the highest
        run it newly covered, if any.
        """
        if not self.refresh:
            return None
        done = self.finished_runs()
        refreshed = self.marts_log.entries()
        number = max(refreshed, default=0) + 1
        pending = sorted(done - {run for entry in refreshed.values() for run in entry["runs"]})
        if refreshed and not pending:
            return None
        zones = ZoneSums(self.spark, f"{self.workdir}/zone_sums")
        if refreshed:
            tokens = self.fact.manifest()["tokens"]
            dates = {date for run in pending for date in tokens[self.token(run)]["dates"]}
            added = reduce(DataFrame.unionByName, [self.fact.written(self.token(run)) for run in pending])
        else:
            dates, added = None, self.fact.read()
        run_all_at_once(
            {
                "dated": lambda: refresh_dated_marts(self.fact, self.mart, dates),
                "zones": lambda: zones.refresh(added, number, self.mart),
            }
        )
        return self._log_refresh(number, done if not refreshed else pending)

    def _log_refresh(self, number: int, runs: Iterable[int]) -> int | None:
        runs = sorted(runs)
        self.marts_log.record(number, {"runs": runs})
        return runs[-1] if runs else None

    def mart(self, name: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.workdir}/marts/{name}", MART_KEYS[name], MART_SCHEMAS[name])

    def run(self, max_runs: int | None = None) -> list[RunReport]:
        """Load unfinished runs in order; stop after ``max_runs`` of them if given."""
        done = {r.run_id for r in self.prepare()}
        loaded = []
        for run in self.run_plan():
            if int(run["run_id"]) in done:
                continue
            if max_runs is not None and len(loaded) >= max_runs:
                break
            loaded.append(self.load_run(run))
        self.refresh_marts()
        self.fact.compact(MOST_COMMITS)
        return loaded

    def facts(self) -> DataFrame:
        return self.fact.read().select(*FACT_COLUMNS)


# A date's facts are written anew, as one, once they lie in more than this many commits.
MOST_COMMITS = 32

DATED_MARTS = ["daily_kpis", "hourly_kpis", "payment_kpis"]
PROGRESS_SCHEMA = (
    "run_id bigint, bookmark_before timestamp_ntz, lower_bound timestamp_ntz, "
    "staged_rows bigint, inserted_rows bigint, bookmark_after timestamp_ntz"
)


def lookback_losses(records: DataFrame, stored: DataFrame, facts: DataFrame) -> DataFrame:
    """Staged trips that neither were stored before nor reached the fact table.

    ``first_run`` is the run of the trip's first record, which staging keeps.
    """
    staged = stage_trips(records, keep=["run_id"]).where(F.col("trip_id").isNotNull())
    lost = (
        staged.select("trip_id", F.col("run_id").alias("first_run"), "trip_start_timestamp")
        .join(stored.select("trip_id"), "trip_id", "left_anti")
        .join(facts.select("trip_id"), "trip_id", "left_anti")
    )
    return lost.select(
        "trip_id",
        "first_run",
        "trip_start_timestamp",
        F.when(F.col("trip_start_timestamp").isNull(), "null_start").otherwise("before_lookback").alias("reason"),
    )


def upsert_daily_by_run(records: DataFrame, runs: DataFrame, table: KeyedTable, workdir: str) -> None:
    """Upsert each fetch run's own daily totals into ``table``, run after run.

    All runs are staged and summarised in one pass (one row per run and date),
    written once; the per-run upserts then read only that small table.
    """
    spark = records.sparkSession
    by_run = marts.daily_kpis(stage_trips(records, within=["run_id"]), by=["run_id"])
    builds = VersionedTable(spark, workdir)
    builds.write_version(by_run, partition_by=["run_id"])
    summary = builds.read()
    for row in runs.select("run_id").orderBy("run_id").collect():
        run_id = row["run_id"]
        table.upsert(summary.where(F.col("run_id") == run_id).drop("run_id"))
