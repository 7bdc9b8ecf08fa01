"""SimHash fingerprints and search within a Hamming radius.

The terms of a text are its pairs of neighbouring words, the ends of the text
counting as words. Every occurrence of a term votes on each of the 64 bits by
the hash of the term, so a term weighs as much as it is frequent; a bit is set
if more than half of the votes are for it. Texts that share most of their
terms get fingerprints that differ in few bits.

Null and empty texts have the terms of two ends alone. Equal texts have equal
fingerprints.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
# Each sum counts two bits, kept 32 bits apart in a long, so a text may have four billion terms.
LANES = 32
LANE_MASK = (1 << LANES) + 1


def term_hashes(text: Column) -> Column:
    """The hashes of all terms of a text, as an array of longs."""
    # With a blank at either end, the first and the last word are empty: the ends of the text.
    framed = F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" "))
    words = F.split(framed, r"[^\p{L}\p{N}]+")
    following = F.concat(F.slice(words, 2, F.size(words)), F.array(F.lit("")))
    return F.zip_with(words, following, lambda a, b: F.xxhash64(a, b))


def fingerprints(rows: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Replace text columns by 64-bit fingerprints: ``texts`` maps each one to its fingerprint's name.

    Terms become rows and are counted per text by the task that reads them, so
    only the counts are shuffled and a very long text takes no more memory than
    a short one.
    """
    kept = [c for c in rows.columns if c not in texts]
    terms = F.array(*[F.struct(F.lit(i).alias("_text"), term_hashes(F.col(c)).alias("_terms")) for i, c in enumerate(texts)])
    hashes = (
        rows.select(F.struct(*kept).alias("_kept"), F.monotonically_increasing_id().alias("_row"), terms.alias("_texts"))
        .select("_row", "_kept", F.inline("_texts"))
        .select("_row", "_text", "_kept", F.explode("_terms").alias("_hash"))
    )
    lanes = [F.sum(F.shiftrightunsigned("_hash", i).bitwiseAND(F.lit(LANE_MASK))).alias(f"_{i}") for i in range(LANES)]
    # As a grouping key, the struct leaves only numbers to aggregate, which Spark does by hash and without sorting the terms.
    counted = hashes.groupBy("_row", "_text", "_kept").agg(F.count(F.lit(1)).alias("_n"), *lanes)

    def bit(place: int) -> Column:
        ones = F.shiftrightunsigned(f"_{place % LANES}", place // LANES * 32).bitwiseAND(F.lit((1 << 32) - 1))
        value = 1 << place if place < BITS - 1 else -(1 << place)
        return F.when(ones * 2 > F.col("_n"), F.lit(value).cast("long")).otherwise(F.lit(0).cast("long"))

    made = counted.select("_row", "_text", "_kept", reduce(Column.bitwiseOR, [bit(i) for i in range(BITS)]).alias("_print"))
    named = [F.max(F.when(F.col("_text") == i, F.col("_print"))).alias(name) for i, name in enumerate(texts.values())]
    return made.groupBy("_row", "_kept").agg(*named).select("_kept.*", *texts.values())


def distance(a: Column, b: Column) -> Column:
    """Bits in which two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, 0 to 1."""
    return 1 - distance(a, b) / BITS


def block_keys(fingerprint: Column, radius: int, blocks: int) -> Column:
    """One key for each block table: the fingerprint with ``radius`` of its blocks blanked out.

    Two fingerprints within the radius differ in at most ``radius`` blocks, so
    they agree in the table in which those are blank.
    """
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    keys = []
    for table, blank in enumerate(combinations(range(blocks), radius)):
        mask = sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in range(blocks) if b not in blank)
        mask -= (1 << BITS) if mask >> (BITS - 1) else 0
        keys.append(F.struct(F.lit(table).alias("table"), fingerprint.bitwiseAND(F.lit(mask).cast("long")).alias("key")))
    return F.array(*keys)


def near_fingerprints(
    queries: DataFrame, fingerprints: DataFrame, radius: int = 3, blocks: int = 6, fingerprint: str = "fingerprint"
) -> DataFrame:
    """All pairs of a query's and a stored fingerprint at most ``radius`` bits apart.

    Both sides are reduced to distinct fingerprints first, so copies of a text
    cost nothing; join the result back to get their rows. Returns ``query``,
    ``found`` and ``distance``, one row for each pair, the query's own
    fingerprint included if it is stored.
    """

    def tables(rows: DataFrame, name: str) -> DataFrame:
        distinct = rows.where(F.col(fingerprint).isNotNull()).select(F.col(fingerprint).alias(name)).distinct()
        return distinct.select(name, F.inline(block_keys(F.col(name), radius, blocks)))

    apart = distance(F.col("query"), F.col("found"))
    pairs = tables(queries, "query").join(tables(fingerprints, "found"), ["table", "key"]).where(apart <= radius)
    return pairs.select("query", "found", apart.alias("distance")).distinct()
