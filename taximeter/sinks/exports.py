"""Dashboard exports: one ordered CSV file per mart, and the JSON quality report.

CSV follows the common spreadsheet dialect: a header row, fields quoted only
when they hold a comma, quote or line break, quotes doubled, NULL and empty
text both written as empty fields, spaces kept and CRLF line ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taximeter.sinks.store import Folder

LINE_END = "\r\n"
NEEDS_QUOTES = r'[",\r\n]'


# Export order of each mart ("-" means descending); zone ties are broken by the area pair.
EXPORT_ORDER: dict[str, list[str]] = {
    "daily_kpis": ["trip_date"],
    "hourly_kpis": ["trip_date", "trip_hour"],
    "zone_kpis": ["-total_trips", "pickup_community_area", "dropoff_community_area"],
    "zone_coords": ["community_area"],
    "payment_kpis": ["trip_date", "payment_type", "company"],
}


def order_columns(spec: list[str]) -> list[Column]:
    return [F.desc(c[1:]) if c.startswith("-") else F.asc(c) for c in spec]


def csv_field(value: Column, is_text: bool) -> Column:
    """One CSV field: empty for NULL, quoted with doubled quotes when needed."""
    text = value if is_text else value.cast("string")
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(text.rlike(NEEDS_QUOTES), quoted).otherwise(text)


def csv_lines(df: DataFrame) -> Column:
    """Each row as one CSV line, in column order."""
    fields = [csv_field(F.col(f.name), isinstance(f.dataType, T.StringType)) for f in df.schema.fields]
    return F.concat_ws(",", *fields)


def write_csv(df: DataFrame, folder: str, name: str, order: list[str]) -> str:
    """Write ``df`` sorted by ``order`` as one CSV file ``<folder>/<name>.csv``.

    Lines are built with column expressions and written as text: Spark's CSV
    writer would turn a line break inside a quoted field into the line
    separator. The header sorts first. One task sorts and writes the whole
    file, as a single file needs; a mart has one row per key (dates, hours,
    areas, companies), and a task that runs out of memory sorts on disk.
    """
    spark = df.sparkSession
    header = ",".join(
        f'"{c}"' if any(ch in c for ch in ',"\r\n') else c for c in df.columns
    )
    order_cols = [c.lstrip("-") for c in order]
    body = df.select(F.lit(1).alias("_part"), *order_cols, csv_lines(df).alias("value"))
    head = spark.createDataFrame([(header,)], "value string").select(
        F.lit(0).alias("_part"), *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in order_cols], "value"
    )
    staging = f"{folder.rstrip('/')}/_{name}_parts"
    (
        head.unionByName(body)
        .repartition(1)
        .sortWithinPartitions(F.col("_part"), *order_columns(order))
        .select("value")
        .write.mode("errorifexists")
        .option("lineSep", LINE_END)
        .text(staging)
    )
    out = Folder(spark, folder)
    parts = out.files(f"_{name}_parts", ".txt")
    target = out.child(f"{name}.csv")
    out.rename(parts[0], target)
    return target


def write_report(report: DataFrame, folder: str, name: str = "quality_report") -> str:
    """Write the one-row report document as a single JSON file ``<folder>/<name>.json``."""
    spark = report.sparkSession
    staging = f"{folder.rstrip('/')}/_{name}_parts"
    report.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", "false").json(staging)
    out = Folder(spark, folder)
    parts = out.files(f"_{name}_parts", ".json")
    target = out.child(f"{name}.json")
    out.rename(parts[0], target)
    return target
