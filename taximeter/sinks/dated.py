"""A keyed table stored by date, with an index of its keys.

Parquet has no keys and no updates. This table adds both with plain folders:

* ``data/commit=.../trip_date=.../`` holds the rows of each write, by date;
* ``keys/commit=.../bucket=.../`` holds their keys and dates, by hash bucket;
* ``manifest/`` names, in small JSON files, the commits that make up each date.

The newest manifest is the table. A write first stores its files and then adds a
manifest, so readers see all of it or nothing, and a write cut short leaves
files that no manifest names. A date is replaced by naming another commit for
it, and no other date is touched. Nothing is ever overwritten or deleted.

To find which of some rows are stored already, only the buckets of their keys
are read, and only keys and rows that may match are joined (``operators.marks``).
A table has one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taximeter.operators.marks import marks, split
from taximeter.sinks.store import Folder, gathered, partitioned_write, unsorted

BUCKETS = 16
# The folder name that Spark gives to rows without a date.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Written:
    """The dates that a write changed, and its metrics; None if it had been written before."""

    dates: list[str]
    metrics: dict | None


class DatedTable:
    """Rows with a unique, non-null ``key`` and a ``date``, in one Parquet folder for each date and write.

    ``carried`` names further columns that the index keeps beside a row's key,
    for writers that must compare them. ``buckets`` counts for a new table; a
    large one needs about as many as make a bucket's keys fit one task.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        key: str = "trip_id",
        date: str = "trip_date",
        carried: Iterable[str] = (),
        buckets: int = BUCKETS,
    ):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.key, self.date, self.carried = key, date, list(carried)
        self.log = Folder(spark, f"{self.path}/manifest")
        self.new_table = {"buckets": buckets, "dates": {}, "commits": {}, "tokens": {}}

    # -- manifest --------------------------------------------------------------------
    def manifest(self) -> dict:
        """``dates`` (each date's commits), ``commits`` and ``tokens`` (the dates each one wrote) and ``buckets``."""
        names = [n for n in self.log.names() if n.endswith(".json")]
        return json.loads(self.log.read_text(names[-1])) if names else self.new_table

    def exists(self) -> bool:
        return bool(self.log.names())

    def _publish(self, manifest: dict) -> None:
        names = [n for n in self.log.names() if n.endswith(".json")]
        number = int(names[-1].removesuffix(".json")) + 1 if names else 1
        self.log.write_text(f"{number:09d}.json", json.dumps(manifest))

    # -- reading ---------------------------------------------------------------------
    def _rows(self, pieces: dict[str, list[str]], manifest: dict) -> DataFrame:
        """The rows of some dates of some commits; a commit wanted whole is listed as one folder."""
        root = f"{self.path}/data"
        paths = []
        for commit, dates in pieces.items():
            whole = len(dates) == len(manifest["commits"][commit])
            paths += [f"{root}/commit={commit}"] if whole and dates else [f"{root}/commit={commit}/{self.date}={d}" for d in dates]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        schema = T.StructType([*self.schema.fields, T.StructField("commit", T.StringType())])
        return self.spark.read.schema(schema).option("basePath", root).parquet(*paths).select(*self.schema.fieldNames())

    def read(self, dates: Iterable[str] | None = None) -> DataFrame:
        """The table, or the rows of some dates (as ``dates_of`` names them), reading no others."""
        manifest, pieces = self.manifest(), {}
        live = manifest["dates"]
        for date in live if dates is None else [d for d in dates if d in live]:
            for commit in live[date]:
                pieces.setdefault(commit, []).append(date)
        return self._rows(pieces, manifest)

    def written(self, token: str) -> DataFrame:
        """The rows that were written under a token."""
        manifest = self.manifest()
        commit = manifest["tokens"][token]["commit"]
        return self._rows({commit: manifest["commits"][commit]}, manifest)

    def dates_of(self, rows: DataFrame) -> list[str]:
        """The distinct dates of some rows, by the names their folders have."""
        names = rows.select(F.coalesce(F.col(self.date).cast("string"), F.lit(NO_DATE)).alias("d")).distinct()
        return sorted(r["d"] for r in names.collect())

    def _dates_in(self, commit: str) -> list[str]:
        folders = Folder(self.spark, f"{self.path}/data/commit={commit}").names()
        return [f.split("=", 1)[1] for f in folders if f.startswith(f"{self.date}=")]

    def bucket(self, manifest: dict | None = None) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit((manifest or self.manifest())["buckets"])).cast("int")

    def stored_keys(self, rows: DataFrame) -> DataFrame:
        """Key, date and carried columns of those stored rows whose key is among the given rows.

        Only the buckets of the given keys are read. The given rows are read
        several times, so they should be written ones and not a long computation.
        """
        hashed, likely = F.xxhash64(self.key), self._likely_keys(rows)
        _, asked = split(rows.select(self.key), hashed, marks(likely, hashed))
        return likely.join(asked, self.key, "left_semi").select(*likely.columns)

    def _likely_keys(self, rows: DataFrame) -> DataFrame:
        """What the index keeps of all stored rows whose key is among the given rows, and of a few others."""
        manifest = self.manifest()
        fields = [self.schema[c] for c in (self.key, self.date, *self.carried)]
        live = [(commit, date) for date, commits in manifest["dates"].items() for commit in commits]
        wanted = rows.select(self.key).dropna()
        buckets = [r[0] for r in wanted.select(self.bucket(manifest)).distinct().collect()] if live else []
        if not buckets:
            return self.spark.createDataFrame([], T.StructType(fields))
        commits = sorted({commit for commit, _ in live})
        place = [T.StructField("commit", T.StringType()), T.StructField("bucket", T.IntegerType())]
        reader = self.spark.read.schema(T.StructType([*fields, *place])).option("basePath", f"{self.path}/keys")
        keys = reader.parquet(*[f"{self.path}/keys/commit={c}" for c in commits]).where(F.col("bucket").isin(buckets))
        if len(live) < sum(len(manifest["commits"][c]) for c in commits):
            # Some dates of these commits have been replaced since; one row for each date and commit says which are left.
            left = self.spark.createDataFrame(live, "commit string, _date string")
            own = F.coalesce(F.col(self.date).cast("string"), F.lit(NO_DATE))
            keys = keys.withColumn("_date", own).join(F.broadcast(left), ["commit", "_date"], "left_semi")
        hashed = F.xxhash64(self.key)
        return split(keys, hashed, marks(wanted, hashed))[1].select(*[f.name for f in fields])

    # -- writing ---------------------------------------------------------------------
    def commit(
        self,
        rows: DataFrame,
        token: str | None = None,
        replaced: Iterable[str] = (),
        metrics: list[Column] | None = None,
        by_date: bool = False,
    ) -> Written:
        """Add rows with new keys; the ``replaced`` dates then hold only what is written here.

        ``metrics`` are observed while the rows are written. Rows that are read
        from files kept ``by_date`` are written without a shuffle.
        """
        name, replaced = uuid.uuid4().hex[:12], sorted(replaced)
        seen = Observation(f"commit_{name}") if metrics else None
        target = f"{self.path}/data/commit={name}"
        with unsorted(rows, [self.date]):
            partitioned_write(rows.select(*self.schema.fieldNames()), [self.date], observation=seen, metrics=metrics, placed=by_date).parquet(target)
        dates, manifest = self._dates_in(name), self.manifest()
        manifest["commits"][name] = dates
        if dates:
            keys = self._rows({name: dates}, manifest).select(self.key, self.date, *self.carried, self.bucket(manifest).alias("bucket"))
            with unsorted(keys, ["bucket"]):
                partitioned_write(keys, ["bucket"]).parquet(f"{self.path}/keys/commit={name}")
        live = {date: commits for date, commits in manifest["dates"].items() if date not in replaced}
        live |= {date: [*live.get(date, []), name] for date in dates}
        touched = sorted({*dates, *replaced})
        tokens = manifest["tokens"] | ({token: {"commit": name, "dates": touched}} if token is not None else {})
        self._publish({**manifest, "dates": live, "tokens": tokens})
        return Written(touched, seen.get if seen is not None else None)

    def merge(
        self,
        rows: DataFrame,
        token: str | None = None,
        wins: Column | None = None,
        metrics: list[Column] | None = None,
        by_date: bool = False,
    ) -> Written:
        """Add the rows whose key is not stored yet, and put those that win in place of the stored ones.

        ``wins`` may compare a row with the columns that the index keeps of the
        stored one, under their names with ``stored_`` before them; without it,
        stored rows never change. Only dates that lose a row are rewritten,
        others just get new files, and a row may move to another date. Rows with
        a null key are left out. The rows are read several times, so they should
        be written or cached ones. If their files are kept ``by_date``, new rows
        are written without a shuffle. A token that has been written before is not
        written again.
        """
        if token is not None and (done := self.manifest()["tokens"].get(token)):
            return Written(done["dates"], None)
        rows = rows.where(F.col(self.key).isNotNull())
        if not self.exists():
            return self.commit(rows, token, metrics=metrics, by_date=by_date)
        known, left = self._merged(rows, self._likely_keys(rows), wins, by_date)
        return self.commit(known, token, replaced=left, metrics=metrics, by_date=by_date)

    def _merged(self, rows: DataFrame, stored: DataFrame, wins: Column | None, by_date: bool) -> tuple[DataFrame, list[str]]:
        """The rows to write and the dates that they replace; ``stored`` has at least the stored keys among those of the rows."""
        columns, hashed = self.schema.fieldNames(), F.xxhash64(self.key)
        new, likely = split(rows.select(columns), hashed, marks(stored, hashed))
        stored = stored.select(*[F.col(c).alias(f"stored_{c}") for c in stored.columns])
        both = likely.join(stored, F.col(self.key) == F.col(f"stored_{self.key}"), "left")
        absent = F.col(f"stored_{self.key}").isNull()
        if wins is None:
            joined = both.where(absent).select(columns)
            return new.unionByName(gathered(joined, [self.date]) if by_date else joined), []
        joined = both.where(absent | wins).select(columns)
        known = new.unionByName(gathered(joined, [self.date]) if by_date else joined)
        replacing = both.where(~absent & wins)
        left = self.dates_of(replacing.select(F.col(f"stored_{self.date}").alias(self.date)))
        if left:
            keys = replacing.select(self.key)
            kept, likely = split(self.read(left), hashed, marks(keys, hashed))
            rest = likely.join(keys, self.key, "left_anti")
            known = known.unionByName(kept).unionByName(gathered(rest, [self.date]) if by_date else rest)
        return known, left

    def compact(self, most: int = 8) -> list[str]:
        """Write the dates that lie in more than ``most`` commits anew, each as one; return them."""
        many = [date for date, commits in self.manifest()["dates"].items() if len(commits) > most]
        if many:
            self.commit(self.read(many), replaced=many)
        return many


__all__ = ["DatedTable", "Written"]
