"""Keyed tables on plain Parquet, safe to rerun and to stop at any point.

Parquet has no MERGE and no primary key, so the two write rules are
expressed as anti-joins and every write goes to a new folder:

* ``KeyedTable.upsert`` (marts, last write wins): the stored rows whose key is
  absent from the new build, plus the new build, written as the next version.
  A table is never overwritten while a plan reads it.
* ``SegmentedTable.insert_absent`` (facts, first write wins): only rows whose
  key is not stored yet, appended as a new segment. Reading the table unions
  its committed segments.

A folder counts once Spark's job commit has written ``_SUCCESS`` into it, so a
write cut short by a lost driver is invisible and simply redone. Folder names
carry a random suffix, so a redo never touches an earlier attempt's files.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from taximeter.functions.packing import rebalanced

_ENTRY = re.compile(r"^(?P<kind>[a-z]+)(?P<number>\d{6,})-[0-9a-f]+$")
# Room for the distinct values of a column of a Parquet file: 250,000 taxi ids. Whether they repeat is
# judged by a column's first page, so a page is large enough to meet the same taxis again.
REPEATED_IDS = {"parquet.dictionary.page.size": 32 << 20, "parquet.page.size": 8 << 20, "parquet.page.row.count.limit": 100_000}


class Folder:
    """Hadoop file system calls for one folder, so that any shared store works."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jpath = jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._jvm = jvm

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str | None = None) -> bool:
        target = self._jpath if name is None else self._jvm.org.apache.hadoop.fs.Path(self.child(name))
        return bool(self._fs.exists(target))

    def names(self) -> list[str]:
        if not self.exists():
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(self._jpath))

    def committed(self) -> list[str]:
        """Names of the sub-folders that hold a success marker, listed in one call."""
        marked = self._fs.globStatus(self._jvm.org.apache.hadoop.fs.Path(self.child("*/_SUCCESS")))
        return sorted(str(s.getPath().getParent().getName()) for s in marked or [])

    def rename(self, source: str, target: str) -> bool:
        path = self._jvm.org.apache.hadoop.fs.Path
        return bool(self._fs.rename(path(source), path(target)))

    def write_text(self, name: str, text: str) -> None:
        """Write a small file that appears whole or not at all; fails if the name is taken."""
        path = self._jvm.org.apache.hadoop.fs.Path
        part, target = path(self.child(f".{name}-{uuid.uuid4().hex[:8]}")), path(self.child(name))
        stream = self._fs.create(part)
        stream.write(text.encode("utf-8"))
        stream.close()
        if self._fs.exists(target) or not self._fs.rename(part, target):
            raise FileExistsError(f"{target} has been written by another job")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._jvm.org.apache.hadoop.fs.Path(self.child(name)))
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def files(self, name: str, suffix: str) -> list[str]:
        sub = Folder(self.spark, self.child(name))
        return [sub.child(n) for n in sub.names() if n.endswith(suffix)]


def _entries(folder: Folder, kind: str) -> dict[int, str]:
    """Committed entries of one kind by number; the first committed attempt wins."""
    found: dict[int, str] = {}
    for name in folder.committed():
        m = _ENTRY.match(name)
        if m and m.group("kind") == kind:
            found.setdefault(int(m.group("number")), folder.child(name))
    return found


def _new_entry(folder: Folder, kind: str, number: int) -> str:
    return folder.child(f"{kind}{number:06d}-{uuid.uuid4().hex[:8]}")


def gathered(rows: DataFrame, by: list[str]) -> DataFrame:
    """Rows rebalanced by some columns, if execution is adaptive."""
    adaptive = rows.sparkSession.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
    return rebalanced(rows, by) if adaptive else rows


def partitioned_write(
    rows: DataFrame,
    partition_by: list[str] | None,
    mode: str = "errorifexists",
    observation: Observation | None = None,
    metrics: list[Column] | None = None,
    placed: bool = False,
):
    """A writer for ``rows``, partitioned by ``partition_by`` if given.

    A partitioned write is preceded by a rebalance on the partition columns:
    adaptive execution then gives each output partition a few right-sized
    files, splitting a partition value too big for one task (a busy date)
    across several, instead of every task writing a file for every value.
    ``metrics`` are observed right before the writer, in the final stage, so a
    map stage recomputed after a lost executor cannot count rows twice.
    Without adaptive execution a rebalance would be a plain hash repartition
    (one task per busy value), so it is then left out. So it is for rows that are
    ``placed``: each task has few values of the partition columns already.
    Ids are random text, which Zstandard stores in half the bytes. A file holds
    the id of each taxi once. Parquet's own limit has room for 8,000 of them, and
    beyond it every row would hold the whole id.
    """
    if partition_by and not placed:
        rows = gathered(rows, partition_by)
    if observation is not None and metrics:
        rows = rows.observe(observation, *metrics)
    writer = rows.write.mode(mode).options(compression="zstd", **REPEATED_IDS)
    return writer.partitionBy(*partition_by) if partition_by else writer


OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def unsorted(rows: DataFrame, partition_by: list[str] | None, most: int = 16) -> Iterator[None]:
    """Within this, a write that is partitioned needs no sort.

    Spark sorts the rows of every task by the partition columns, and a task with
    many rows spills them. Rows that are gathered or placed (``partitioned_write``)
    have few values in each task, so a file is kept open for each instead; only
    beyond ``most`` values is the rest of a task sorted.
    """
    if not partition_by:
        yield
        return
    conf = rows.sparkSession.conf
    before = conf.get(OPEN_FILES, None)
    conf.set(OPEN_FILES, str(most))
    try:
        yield
    finally:
        if before is None:
            conf.unset(OPEN_FILES)
        else:
            conf.set(OPEN_FILES, before)


def key_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Null-safe equality on every key column."""
    conds = [left[k].eqNullSafe(right[k]) for k in keys]
    return reduce(lambda a, b: a & b, conds)


class VersionedTable:
    """A table kept as whole versions; the latest committed version is the table.

    Writing a new version replaces the table for every later reader without
    deleting or overwriting the folder an earlier reader may still be using.
    """

    def __init__(self, spark: SparkSession, path: str, schema=None):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema

    @property
    def path(self) -> str:
        return self.folder.path

    def current(self) -> str | None:
        versions = _entries(self.folder, "v")
        return versions[max(versions)] if versions else None

    def read(self) -> DataFrame | None:
        latest = self.current()
        if latest is None:
            return None
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(latest)

    def write_version(
        self, rows: DataFrame, partition_by: list[str] | None = None, metrics: list[Column] | None = None
    ) -> str | tuple[str, dict]:
        """Write ``rows`` as the next version; with ``metrics``, also return their observed values."""
        versions = _entries(self.folder, "v")
        target = _new_entry(self.folder, "v", (max(versions) if versions else 0) + 1)
        observed = Observation(f"version_{uuid.uuid4().hex[:8]}") if metrics else None
        with unsorted(rows, partition_by):
            partitioned_write(rows, partition_by, observation=observed, metrics=metrics).parquet(target)
        return (target, observed.get) if observed is not None else target


class KeyedTable(VersionedTable):
    """A small keyed table; an upsert writes the merged rows as the next version."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema=None):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def upsert(self, build: DataFrame) -> tuple[str, int]:
        """Insert new keys, replace every measure of stored keys, keep the rest.

        Returns the new version's path and the number of rows in ``build``,
        counted while writing.
        """
        stored = self.read()
        built = F.lit(True)
        if stored is None:
            merged = build.withColumn("_built", built)
        else:
            # The merge reads the build twice, so it is computed once and stored first.
            target = _new_entry(self.folder, "build", max(_entries(self.folder, "v")) + 1)
            build.write.parquet(target)
            build = self.spark.read.schema(build.schema).parquet(target)
            keep = stored.join(build.select(*self.keys), self.keys, "left_anti").withColumn("_built", F.lit(False))
            merged = keep.unionByName(build.select(*stored.columns).withColumn("_built", built))
        # Counted after the union, in the writing stage, so retried map stages cannot count twice.
        seen = Observation(f"upsert_{uuid.uuid4().hex[:8]}")
        merged = merged.observe(seen, F.count_if("_built").alias("rows")).drop("_built")
        target = self.write_version(merged)
        return target, int(seen.get["rows"])


    def replace_part(self, build: DataFrame, part: Column) -> str:
        """Put the build in place of all rows for which ``part`` holds; rows missing from the build are gone."""
        stored = self.read()
        if stored is not None:
            build = stored.where(~F.coalesce(part, F.lit(False))).unionByName(build.select(*stored.columns))
        return self.write_version(build)


class SegmentedTable:
    """An append-only keyed table stored as committed segments."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema=None):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.keys = list(keys)
        self.schema = schema

    @property
    def path(self) -> str:
        return self.folder.path

    def segments(self) -> dict[int, str]:
        return _entries(self.folder, "s")

    def seed(self) -> str | None:
        """The rows the table started with, if any."""
        return _entries(self.folder, "seed").get(0)

    def write_seed(self, rows: DataFrame) -> None:
        rows.write.parquet(_new_entry(self.folder, "seed", 0))

    def current_paths(self) -> list[str]:
        seed = self.seed()
        return ([seed] if seed else []) + [path for _, path in sorted(self.segments().items())]

    def read(self) -> DataFrame | None:
        paths = self.current_paths()
        if not paths:
            return None
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*paths)

    def next_number(self) -> int:
        segments = self.segments()
        return (max(segments) if segments else 0) + 1

    def write_segment(
        self, rows: DataFrame, number: int | None = None, partition_by: list[str] | None = None
    ) -> tuple[int, str, bool]:
        """Write rows as segment ``number`` unless it is already committed.

        Returns (number, path, written). A replayed segment is left as it is.
        """
        number = self.next_number() if number is None else number
        done = self.segments().get(number)
        if done is not None:
            return number, done, False
        target = _new_entry(self.folder, "s", number)
        with unsorted(rows, partition_by):
            partitioned_write(rows, partition_by).parquet(target)
        return number, target, True

    def absent(self, incoming: DataFrame, few: bool = False) -> DataFrame:
        """Incoming rows whose key is not stored; NULL keys never count as stored.

        With ``few`` (an increment much smaller than the table) the stored keys
        are first semi-joined to the incoming keys, which adaptive execution can
        broadcast: the table is then scanned and probed in place instead of all
        its keys being shuffled. ``incoming`` is read twice, so it should be a
        cheap plan (a written table), not a long computation.
        """
        stored = self.read()
        if stored is None:
            return incoming
        keys = stored.select(*self.keys)
        if few:
            keys = keys.join(incoming.select(*self.keys).dropna(), self.keys, "left_semi")
        return incoming.join(keys, self.keys, "left_anti")

    def insert_absent(
        self,
        incoming: DataFrame,
        number: int | None = None,
        metrics: list[Column] | None = None,
        few: bool = False,
    ) -> tuple[int, str, dict | None]:
        """Append rows whose key is new (first write wins); a rerun adds nothing.

        ``metrics`` are aggregate columns observed over the inserted rows while
        they are written; they come back as a dict, or None when the segment
        was already committed by an earlier attempt and nothing was written.
        """
        number = self.next_number() if number is None else number
        done = self.segments().get(number)
        if done is not None:
            return number, done, None
        rows = self.absent(incoming, few=few)
        observed = None
        if metrics:
            observed = Observation(f"insert_{uuid.uuid4().hex[:8]}")
            rows = rows.observe(observed, *metrics)
        _, path, _ = self.write_segment(rows, number)
        return number, path, (observed.get if observed is not None else {})


class ProgressLog:
    """Durable job progress: one small JSON file for each finished step."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def entries(self) -> dict[int, dict]:
        """What was recorded of each step, by its number."""
        names = [n for n in self.folder.names() if n.endswith(".json")]
        return {int(n.removesuffix(".json")): json.loads(self.folder.read_text(n)) for n in names}

    def record(self, number: int, entry: dict) -> None:
        """Record a finished step; one that has been recorded stays as it is. Times are stored as text."""
        name = f"{number:09d}.json"
        if not self.folder.exists(name):
            self.folder.write_text(name, json.dumps(entry, default=str))


__all__ = ["Folder", "KeyedTable", "ProgressLog", "SegmentedTable", "VersionedTable", "key_match"]
