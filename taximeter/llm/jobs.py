"""The operators applied to whole landed tables, each taking (spark, folder).

``folder`` holds ``documents``, ``benchmark``, ``labels`` and ``conversations``
as Parquet. Each job runs its operator with production parameters and returns
one row per document (or pair, or conversation) in a compact, checkable form.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taximeter.llm import chats, decontamination, fill_in_middle, licenses, near_duplicates, pieces, secret_scan, sharding, toxicity
from taximeter.llm.exact_duplicates import exact_duplicates
from taximeter.llm.tables import read_table

SHARDS = 16
TOXIC = 0.3
PIECES = "piece_bpe_32k.model"


def sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def piece_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECES)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document into one of 16 equal shards, and say where it goes with a 17th."""
    text = F.coalesce("text", F.lit(""))
    placed = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
        sharding.shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    return sharding.with_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def format_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Render every conversation that no longer one continues."""
    return chats.render_conversations(read_table(spark, folder, "conversations"))


def render_irregular(spark: SparkSession, folder: str) -> DataFrame:
    """Render the conversations in which a turn has no number or shares it with another.

    Repeated rows count once. Different turns of one number all stay, next to
    each other, and those without a number come last.
    """
    turns = read_table(spark, folder, "conversations")
    irregular = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("turn").alias("numbers")).where("rows > numbers")
    known = irregular.select(F.col("conv_id").alias("_id"))
    return chats.render_conversations(turns.join(known, turns["conv_id"].eqNullSafe(known["_id"]), "left_semi"))


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document, with the number and first and last place of the base phrases."""
    scanned = licenses.scan_licences(read_table(spark, folder, "documents"))
    base = [number for number, x in enumerate(licenses.LICENCES) if x.base]
    starts = F.transform(F.filter("matches", lambda m: m["licence"].isin(base)), lambda m: m["start"])
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        "base_labels",
        "labels",
        "score",
    )


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark text, with that text's id."""
    documents, benchmark = [read_table(spark, folder, t) for t in ("documents", "benchmark")]
    return decontamination.find_overlaps(documents, benchmark, ["doc_id"])


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicate documents that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the SentencePiece model and decode it again; digests of both."""
    encoded = read_table(spark, folder, "documents").select("doc_id", pieces.encode(F.col("text"), piece_file()).alias("ids"))
    return encoded.withColumn("decoded", pieces.decode(F.col("ids"), piece_file())).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, by their checksum, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    documents, labels = [read_table(spark, folder, t) for t in ("documents", "labels")]
    return toxicity.fit_model(documents, labels.where(~held_out(F.col("doc_id"))))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of the held-out quarter are not used."""
    model = toxicity_model(spark, folder)
    scored = read_table(spark, folder, "documents").select("doc_id", toxicity.toxicity("text", model).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of those that stand alone, their digest, and all spans."""
    found = read_table(spark, folder, "documents").select("doc_id", secret_scan.find_secrets("text").alias("spans"))
    alone = [kind for kind, *_ in secret_scan.ALONE]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(alone))
    return found.select(
        "doc_id",
        *[count(kind) for kind in alone],
        F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("spans")).alias("spans"),
    )


def cut_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Turn every document into a fill-in-the-middle text; digests of that text and of the one rebuilt from it."""
    made = fill_in_middle.fill_in_middle(read_table(spark, folder, "documents"))
    return made.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha256(F.col("output")).alias("output_sha256"),
        sha256(fill_in_middle.restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the documents with equal texts stays, for every document."""
    return exact_duplicates(read_table(spark, folder, "documents"))
