"""Exact duplicates by counting quotient filters.

Every partition builds a filter of its texts' fingerprints. A fingerprint is
split: its high bits, the quotient, are only marked in a bitmap, and its low
bits, the remainder, are kept in order, with marks where the run of one quotient
ends. Fingerprints that occur more than once have a count. Nothing is lost, so
filters of different sizes can be merged by their sorted contents. They are
shuffled by range of fingerprints, in regions that hold about as many
fingerprints each, however large the table is.

Texts whose fingerprint is counted more than once go on to be compared byte by
byte: they are grouped by the text itself, each partition sending a text once.
Texts are equal if they are identical after the letters A to Z are lower-cased;
other letters keep their case. A null text is empty.

Of equal texts the document with the highest id stays. Rows with the same id
stay or go together, and each counts; a null id is lower than any other.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taximeter.llm.tables import stored

FINGERPRINT_BITS = 60
ROWS_PER_REGION = 1 << 20
# A text that more than one row in this many has: there are fewer of them than this number.
FREQUENT = 1000
FILTER = "region int, size int, occupied binary, ends binary, remainders binary, repeated binary, counts binary"
REPEATED = "fingerprint long, copies long"


@F.arrow_udf(T.StringType())
def folded_sha256(texts: pa.Array) -> pa.Array:
    """The digest of each text with A to Z lower-cased."""
    return pa.array([hashlib.sha256((t.as_py() or "").encode().lower()).hexdigest() for t in texts], pa.string())


def fingerprint(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, FINGERPRINT_BITS // 4), 16, 10).cast("long")


def packed(region: int, values: np.ndarray, counts: np.ndarray, bits: int) -> dict:
    """The filter of one region's fingerprints, which are distinct and in order; ``bits`` is their size without the region's."""
    quotient_bits = min(bits, len(values).bit_length())
    low = bits - quotient_bits
    values = values & ((1 << bits) - 1)
    quotients = values >> low
    occupied = np.zeros(1 << quotient_bits, dtype=bool)
    occupied[quotients] = True
    width = (low + 7) // 8
    remainders = (values & ((1 << low) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return {
        "region": region,
        "size": len(values),
        "occupied": np.packbits(occupied).tobytes(),
        "ends": np.packbits(np.append(quotients[1:] != quotients[:-1], True)).tobytes(),
        "remainders": remainders.tobytes(),
        "repeated": np.packbits(counts > 1).tobytes(),
        "counts": counts[counts > 1].astype("<i8").tobytes(),
    }


def unpacked(row: dict, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of a filter, in order, and their counts."""
    size = row["size"]
    flags = lambda name, count: np.unpackbits(np.frombuffer(row[name], dtype=np.uint8), count=count).astype(bool)
    quotient_bits = min(bits, size.bit_length())
    low = bits - quotient_bits
    runs = np.cumsum(np.append(False, flags("ends", size)[:-1]))
    quotients = np.flatnonzero(flags("occupied", 1 << quotient_bits))[runs]
    remainders = np.zeros((size, 8), dtype=np.uint8)
    remainders[:, : (low + 7) // 8] = np.frombuffer(row["remainders"], dtype=np.uint8).reshape(size, -1)
    counts = np.ones(size, dtype=np.int64)
    counts[flags("repeated", size)] = np.frombuffer(row["counts"], dtype="<i8")
    return (row["region"] << bits) | (quotients << low) | remainders.view("<u8").ravel().astype(np.int64), counts


def filter_rows(fingerprints: np.ndarray, bits: int) -> Iterator[dict]:
    """The filters of a partition's fingerprints, one for each region."""
    values, counts = np.unique(fingerprints, return_counts=True)
    regions, starts = np.unique(values >> bits, return_index=True)
    for region, start, end in zip(regions, starts, [*starts[1:], len(values)]):
        yield packed(int(region), values[start:end], counts[start:end], bits)


def merged(filters: list[dict], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of all filters of a region, in order, and the sums of their counts."""
    parts = [unpacked(row, bits) for row in filters]
    values, counts = [np.concatenate(x) for x in zip(*parts)]
    order = np.argsort(values, kind="stable")  # merges the sorted parts
    values, counts = values[order], counts[order]
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return values[starts], np.add.reduceat(counts, starts)


def repeated_fingerprints(digests: DataFrame, rows: int) -> DataFrame:
    """The fingerprints that more than one of the ``rows`` digests has, with their number."""
    bits = FINGERPRINT_BITS - max(0, (rows // ROWS_PER_REGION).bit_length())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [batch.column(0).to_numpy() for batch in batches]
        if seen:
            for row in filter_rows(np.concatenate(seen), bits):
                yield pa.RecordBatch.from_pylist([row], FILTERS)

    def merge(table: pa.Table) -> pa.Table:
        values, counts = merged(table.to_pylist(), bits)
        return pa.table({"fingerprint": values[counts > 1], "copies": counts[counts > 1]})

    filters = digests.select(fingerprint(F.col("digest")).alias("fingerprint")).mapInArrow(build, FILTER)
    return filters.groupBy("region").applyInArrow(merge, REPEATED)


FILTERS = pa.schema([("region", pa.int32()), ("size", pa.int32())] + [(n, pa.binary()) for n in ("occupied", "ends", "remainders", "repeated", "counts")])


def equal_texts(documents: DataFrame, repeated: DataFrame, key: str, text: str) -> DataFrame:
    """The texts that several documents have: their ``digest``, the id that stays and the number of ``copies``."""
    said = documents.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    said = said.withColumn("digest", folded_sha256("text")).withColumn("fingerprint", fingerprint(F.col("digest")))
    again = said.join(repeated.select("fingerprint"), "fingerprint", "left_semi")
    folded = F.translate("text", string.ascii_uppercase, string.ascii_lowercase).alias("folded")
    groups = again.groupBy("digest", folded).agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
    return groups.where("copies > 1").select("digest", "keep_id", "copies")


def with_copies(digests: DataFrame, texts: DataFrame, rows: int) -> DataFrame:
    """Each row of ``digests`` with the columns of its text in ``texts``, null if its text is not there.

    Frequent texts are fewer than ``FREQUENT`` and are broadcast, so that their
    many rows stay where they are; the others are joined by a shuffle.
    """
    often = F.col("copies") * FREQUENT > rows
    frequent, others = [
        texts.where(condition).select(F.col("digest").alias(f"{p}_digest"), *[F.col(c).alias(f"{p}_{c}") for c in ("keep_id", "copies")])
        for p, condition in (("f", often), ("o", ~often))
    ]
    known = digests.join(F.broadcast(frequent), F.col("digest") == F.col("f_digest"), "left")
    # Rows that have been joined get a key that is no digest and differs from row to row.
    rest = F.when(F.col("f_digest").isNull(), F.col("digest")).otherwise(F.xxhash64("doc_id").cast("string"))
    both = known.withColumn("rest", rest).join(others, F.col("rest") == F.col("o_digest"), "left")
    return both.select("doc_id", "digest", *[F.coalesce(f"f_{c}", f"o_{c}").alias(c) for c in ("keep_id", "copies")])


def exact_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the id of the document that stays and ``text_sha256`` the
    digest of the lower-cased text. Other columns of the documents are left out.
    """
    digests = stored(documents.select(F.col(key).alias("doc_id"), folded_sha256(F.col(text)).alias("digest")), "digests")
    rows = digests.count()
    repeated = stored(repeated_fingerprints(digests, rows), "repeated-fingerprints")
    texts = stored(equal_texts(documents, repeated, key, text), "equal-texts")
    keep = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return with_copies(digests, texts, rows).select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
