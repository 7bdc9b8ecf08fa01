"""Reading the text tables and storing intermediate results for the operators."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from taximeter.session import fresh_folder


PACKAGE = Path(__file__).parents[1]


def send_package(spark: SparkSession) -> None:
    """Let Python workers import this package where it is not installed.

    Spark sends the archive from the driver to every executor, as it does with
    ``--py-files``; once for each application.
    """
    context = spark.sparkContext
    if f"{PACKAGE.name}.zip" not in context._python_includes:
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{PACKAGE.name}", "zip", PACKAGE.parent, PACKAGE.name)
        context.addPyFile(archive)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder``, read by Spark so that any store works."""
    send_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to the shared work folder and read them back.

    Later steps then start from files that outlive any executor, and work that
    is used more than once is done once.
    """
    target = fresh_folder(rows.sparkSession, name)
    rows.write.parquet(target)
    return rows.sparkSession.read.schema(rows.schema).parquet(target)


def unused(rows: DataFrame, *names: str) -> list[str]:
    """Names for helper columns: the given ones, each with underscores before it until the rows have no such column."""
    taken = {c.lower() for c in rows.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        free.append(name)
    return free
