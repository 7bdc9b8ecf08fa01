"""Prepare a training corpus: filter, deduplicate, decontaminate, redact and encode documents.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes
its result as Parquet in the shared work folder and hands it, read back, to the
next one. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taximeter.llm import decontamination, jobs, near_duplicates, pieces, secret_scan, toxicity
from taximeter.llm.tables import read_table, stored, unused


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the toxicity score clears."""
    model = jobs.toxicity_model(spark, folder)
    (score,) = unused(docs, "_score")
    scored = docs.withColumn(score, toxicity.toxicity("text", model))
    return scored.where(F.col(score) < jobs.TOXIC).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that hold no passage of a benchmark text."""
    (key,) = unused(docs, "_key")
    keyed = docs.withColumn(key, near_duplicates.text_key(F.col("text")))
    leaks = decontamination.overlapping(keyed, read_table(spark, folder, "benchmark"), [key])
    return keyed.join(leaks, key, "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the secrets in every text; ``n_chars`` follows."""
    redacted = docs.withColumn("text", secret_scan.without_secrets("text"))
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of every document."""
    return docs.select("doc_id", "lang", "source", pieces.encode(F.col("text"), jobs.piece_file()).alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
