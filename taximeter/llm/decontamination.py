"""Benchmark decontamination with spaced seeds.

A seed is a window of neighbouring words of which a fixed mask compares some
and ignores the others, so a passage that had words replaced still agrees with
its source in some seed. Seeds of the benchmark and of the documents are joined
by their hashes. Around every hit the two texts are then compared place by
place: they overlap if ``least`` of ``window`` consecutive words that hold the
hit are equal. A benchmark text shorter than the window must agree as a whole
to the same degree.

Documents are searched at every word, so whichever words of a passage were
replaced, the others decide. All masks compare the first word and the one three
places on: a table of fixed size tells where these two can be a pair of the
benchmark, and only there are seeds taken. A second table then drops the seeds
that cannot match before the join: what is shuffled follows the number of likely
hits, not the size of the corpus. With a benchmark too large for the tables more
seeds pass; the join decides. Benchmark texts often repeat a passage: documents
are compared with each distinct passage once, and with its texts only joined to
name them.

Short benchmark texts have few places for a seed, so they also get seeds that
compare three words only. Null and empty texts overlap with nothing, and neither
do benchmark texts of fewer than five words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Places compared by each mask, from the window's first word on. All of them compare the places 0 and PAIR.
MASKS = ((0, 1, 2, 3, 5), (0, 1, 3, 4, 6), (0, 2, 3, 6, 7), (0, 1, 3), (0, 2, 3))
PAIR = 3
# The masks from the fourth on are for benchmark texts of fewer than SHORT words, where the others can miss replaced words.
LONG_MASKS, SHORT, SHORTEST = 3, 12, 5
SPAN = max(max(m) for m in MASKS) + 1
WINDOW = 13
LEAST = 0.8
PASSAGE = ["mask", "hash", "_passage"]
PAIR_BITS, SEED_BITS = 20, 22


def text_words(text: Column) -> Column:
    """A text's words in order, case and punctuation ignored."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def word_hashes(text: Column) -> Column:
    return F.transform(text_words(text), lambda w: F.xxhash64(w))


def pair_at(words: Column, at: Column) -> Column:
    """Hash of the two words that every seed at a place of the text compares; null at the text's end."""
    return F.get(words, at).bitwiseXOR(F.shiftleft(F.get(words, at + PAIR), 1))


def seed_at(words: Column, at: Column, mask: int) -> Column:
    """Hash of the seed of one mask that starts at a place of the text."""
    return F.xxhash64(F.lit(mask), *[F.get(words, at + place) for place in MASKS[mask]])


def marks(hashes: DataFrame, bits: int) -> Column:
    """A table of ``2 ** bits`` bits, 64 to a number, that are set at the low bits of every value of ``hash``.

    It is a scalar subquery, computed once and sent to every task; its size is
    fixed by ``bits`` and does not depend on the data.
    """
    places = hashes.select(slot(F.col("hash"), bits).alias("slot")).where("slot is not null")
    filled = places.groupBy(F.expr("cast(slot div 64 as long)").alias("id")).agg(F.bit_or(F.expr("shiftleft(1L, slot % 64)")).alias("mark"))
    numbers = hashes.sparkSession.range(0, 1 << bits - 6).join(filled, "id", "left")
    pairs = F.sort_array(F.collect_list(F.struct("id", F.coalesce("mark", F.lit(0).cast("long")).alias("mark"))))
    return numbers.agg(F.transform(pairs, lambda x: x["mark"])).scalar()


def marked(table: Column, value: Column, bits: int) -> Column:
    """Whether the table has the low bits of a value."""
    place = slot(value, bits)
    return F.getbit(F.get(table, F.shiftright(place, 6)), place.bitwiseAND(F.lit(63))) == 1


def slot(value: Column, bits: int) -> Column:
    return value.bitwiseAND(F.lit((1 << bits) - 1)).cast("int")


def around(words: Column, at: Column) -> Column:
    """The words of a seed's span and of a window on either side; null beyond the text."""
    return F.transform(F.sequence(F.lit(1 - WINDOW), F.lit(SPAN + WINDOW - 2)), lambda o: F.get(words, at + o))


def benchmark_seeds(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """Every seed of the benchmark with the words around it; ``_passage`` is their hash."""
    words = F.col("_words")
    texts = benchmark.select(item, word_hashes(F.col(text)).alias("_words")).distinct()
    long_enough = texts.where(F.size(words) >= SHORTEST)
    places = long_enough.select("*", F.explode(F.sequence(F.lit(0), F.size(words) - 1)).alias("_at"))
    masks = F.array(*[F.struct(F.lit(m).alias("mask"), seed_at(words, F.col("_at"), m).alias("hash")) for m in range(len(MASKS))])
    needed = F.ceil(F.least(F.lit(WINDOW), F.size(words)) * LEAST)
    seeds = places.select(
        item, "_at", F.inline(masks), needed.alias("_needed"), around(words, F.col("_at")).alias("_item_words"), F.size(words).alias("_n")
    )
    spans = F.array(*[F.lit(max(m)) for m in MASKS])
    fitting = (F.col("_at") + F.get(spans, F.col("mask")) < F.col("_n")) & ((F.col("mask") < LONG_MASKS) | (F.col("_n") < SHORT))
    # The hash function skips nulls, so places beyond the text count as 0.
    passage = F.xxhash64("_needed", F.transform("_item_words", lambda w: F.coalesce(w, F.lit(0).cast("long"))))
    return seeds.where(fitting).withColumn("_passage", passage).drop("_n", "_at")


def passage_hits(documents: DataFrame, benchmark: DataFrame, seeds: DataFrame, keep: list[str], text: str) -> DataFrame:
    """The benchmark passages (``mask``, ``hash`` and ``_passage``) that documents overlap with.

    A passage is a seed with the words around it, whichever texts hold it.
    ``_best`` is the most equal words in a window around the seed.
    """
    passages = seeds.select(*PASSAGE, "_needed", "_item_words").dropDuplicates(PASSAGE)
    own = benchmark.select(word_hashes(F.col(text)).alias("_words"))
    pairs = own.select(F.explode(F.transform("_words", lambda _, at: pair_at(F.col("_words"), at))).alias("hash"))

    def likely(words: Column) -> Column:
        places = F.filter(F.transform(words, lambda _, at: F.when(marked(F.col("_pairs"), pair_at(words, at), PAIR_BITS), at)), lambda at: at.isNotNull())
        seed = lambda at, mask: F.struct(at.alias("at"), F.lit(mask).alias("mask"), seed_at(words, at, mask).alias("hash"))
        taken = F.flatten(F.transform(places, lambda at: F.array(*[seed(at, m) for m in range(len(MASKS))])))
        kept = F.filter(taken, lambda s: marked(F.col("_seeds"), s["hash"], SEED_BITS))
        return F.transform(kept, lambda s: F.struct(s["at"].alias("at"), s["mask"].alias("mask"), s["hash"].alias("hash"), around(words, s["at"]).alias("_own_words")))

    # The words are bound by a lambda and each table is named once, so that Spark does not copy the tables into every row.
    found = (
        documents.select(*keep, F.col(text).alias("_text"), marks(pairs, PAIR_BITS).alias("_pairs"), marks(seeds.select("hash"), SEED_BITS).alias("_seeds"))
        .select(*keep, F.flatten(F.transform(F.array(word_hashes(F.col("_text"))), likely)).alias("_found"))
        # inline_outer: with inline, Spark would first compute every seed once more to drop documents without any.
        .select(*keep, F.inline_outer("_found"))
    )
    # One bit for each place that agrees; the best window is the one with the most bits.
    equal = F.zip_with("_own_words", "_item_words", lambda a, b: F.coalesce((a == b).cast("long"), F.lit(0).cast("long")))
    bits = F.aggregate(equal, F.lit(0).cast("long"), lambda n, x: n * 2 + x)
    windows = lambda b: [F.bit_count(F.shiftright(b, i).bitwiseAND(F.lit((1 << WINDOW) - 1))) for i in range(SPAN + WINDOW - 1)]
    best = F.get(F.transform(F.array(bits), lambda b: F.greatest(*windows(b))), F.lit(0))
    compared = found.join(passages, ["mask", "hash"]).withColumn("_best", best)
    return compared.where(F.col("_best") >= F.col("_needed")).select(*keep, *PASSAGE, "_best", "at")


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, keep: list[str], item: str = "item_id", text: str = "text"
) -> DataFrame:
    """Benchmark texts that documents overlap with: one row for each ``keep`` values and item.

    ``n_equal`` is the most equal words found in a window and ``first_word`` the
    place in the document of the first seed (words from 0).
    """
    seeds = benchmark_seeds(benchmark, item, text)
    hits = passage_hits(documents, benchmark, seeds, keep, text)
    named = hits.join(seeds.select(item, *PASSAGE).distinct(), PASSAGE)
    return named.groupBy(*keep, item).agg(F.max("_best").alias("n_equal"), F.min("at").alias("first_word"))


def overlapping(documents: DataFrame, benchmark: DataFrame, keep: list[str], item: str = "item_id", text: str = "text") -> DataFrame:
    """The distinct ``keep`` values of the documents that overlap with any benchmark text, without naming the texts."""
    return passage_hits(documents, benchmark, benchmark_seeds(benchmark, item, text), keep, text).select(*keep).distinct()
