"""The staging job: landed records to a Parquet staging table partitioned by date.

One Spark job reads the records, deduplicates and types them, and writes
staging; ``DataFrame.observe`` collects the kept and flagged counts in the
writing stage of that same job. Records read are counted by a plain count,
which Parquet answers without reading any column.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taximeter.operators.staging import stage_trips
from taximeter.sources.tables import require_rows
from taximeter.schemas import STAGING_SCHEMA
from taximeter.sinks.store import Folder, VersionedTable


@dataclass(frozen=True)
class StagingCounts:
    rows_read: int
    rows_kept: int
    outliers_flagged: int
    latest_start: datetime | None = None

    @property
    def duplicates_removed(self) -> int:
        return self.rows_read - self.rows_kept

    def as_row(self) -> dict[str, int]:
        return {
            "rows_read": self.rows_read,
            "duplicates_removed": self.duplicates_removed,
            "rows_kept": self.rows_kept,
            "outliers_flagged": self.outliers_flagged,
        }


def write_staging(records: DataFrame, target: str, **limits) -> StagingCounts:
    """Stage ``records`` as the new version of the staging table at ``target``.

    The version is partitioned by trip_date and replaces earlier staging for
    every later reader. The four counts are stored beside it, as JSON. Fails
    before writing anything when there are no records.
    """
    require_rows(records, "trip records")
    rows_read = records.count()
    staged = stage_trips(records, **limits)
    table = VersionedTable(records.sparkSession, target)
    version, kept = table.write_version(
        staged,
        partition_by=["trip_date"],
        metrics=[
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum("is_outlier"), F.lit(0)).alias("outliers"),
            F.max("trip_start_timestamp").alias("latest"),
        ],
    )
    counts = StagingCounts(rows_read=rows_read, rows_kept=int(kept["n"]), outliers_flagged=int(kept["outliers"]), latest_start=kept["latest"])
    _count_folder(records.sparkSession, target).write_text(f"{version.rsplit('/', 1)[1]}.json", json.dumps(counts.as_row()))
    return counts


def _count_folder(spark: SparkSession, path: str) -> Folder:
    return Folder(spark, f"{path.rstrip('/')}/counts")


def read_counts(spark: SparkSession, path: str) -> dict[str, int]:
    """The counts reported by the job that wrote the current staging version."""
    version = VersionedTable(spark, path).current()
    if version is None:
        raise FileNotFoundError(f"no staging under {path}; run the staging job first")
    return json.loads(_count_folder(spark, path).read_text(f"{version.rsplit('/', 1)[1]}.json"))


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """Read the current staging version in staging column order; fails if there is none."""
    staged = VersionedTable(spark, path, STAGING_SCHEMA).read()
    if staged is None:
        raise FileNotFoundError(f"no staging under {path}; run the staging job first")
    return staged.select(*STAGING_SCHEMA.fieldNames())
