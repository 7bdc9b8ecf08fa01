"""Near-duplicate texts by DartMinHash signatures.

A text is a weighted set of its shingles of five words. Every shingle throws
darts at a board over time, the heavier the more often, and each dart carries a
time and one of the signature's coordinates, all drawn from the shingle's hash.
The earliest dart at each coordinate is the signature. Two texts have the same
dart at a coordinate with the probability of their weighted Jaccard similarity.
Texts are compared with equal weights: each distinct shingle counts once, however
often it stands in a text, and the similarity is the plain Jaccard similarity.
Only darts before a deadline are made, chosen so that a text throws about as
many as the signature needs, whatever its length.

Texts that share a band of the signature may be near duplicates. First, in each
band's group every text is compared with the group's first and last text in the
order of a hash, so a group costs in proportion to its size, and most near
duplicates fall into one class. What remains are groups of texts with much in
common, such as a template, that are in several classes. They are compared by
what sets them apart from the rest of their group: texts close to the group's
usual words are linked to the closest one, and the others are joined on their
rarest differences, of which near duplicates must share one. Candidates count
as linked if the exact similarity of their shingle sets reaches the threshold,
and the connected components of the links are the classes.

Equal texts are reduced to one before they are compared. Null and empty texts
are equal; texts without a word are like equal texts only. A text of fewer
than five words is one shingle.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taximeter.llm.components import components
from taximeter.llm.tables import stored, unused

WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 20, 4
SLACK = 1e-6  # for rounding where fractions of sizes are compared
WORD = re.compile(r"\w+")
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mixed(x: np.ndarray, step: int) -> np.ndarray:
    """A 64-bit hash of each number; ``step`` chooses one of many."""
    with np.errstate(over="ignore"):
        x = x + MIX[0] * np.uint64(step + 1)
        x = (x ^ (x >> np.uint64(30))) * MIX[1]
        x = (x ^ (x >> np.uint64(27))) * MIX[2]
    return x ^ (x >> np.uint64(31))


def waits(x: np.ndarray) -> np.ndarray:
    """Exponentially distributed waiting times from hashes."""
    return -np.log(((x >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53)


class WordHashes(dict):
    """Hashes of words that are the same in every process."""

    def __missing__(self, word: str) -> int:
        if len(self) > 300_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingles(text: str, hashes: WordHashes) -> np.ndarray:
    """The distinct hashes of a text's shingles, in order."""
    words = np.array(list(map(hashes.__getitem__, WORD.findall(text.lower()))), dtype=np.uint64)
    if not len(words):
        return words
    size = max(1, len(words) - WORDS + 1)
    total = np.zeros(size, dtype=np.uint64)
    for i in range(min(WORDS, len(words))):
        total = mixed(total ^ words[i : i + size], i)
    return np.unique(total)


def darts(items: np.ndarray, weights: np.ndarray, deadline: float) -> tuple[np.ndarray, np.ndarray]:
    """Times and hashes of all darts that the items throw before the deadline."""
    times, values = [], []
    time, throw = np.zeros(len(items)), 0
    while len(items):
        time = time + waits(mixed(items, 2 * throw)) / weights
        early = time < deadline
        items, weights, time = items[early], weights[early], time[early]
        times.append(time)
        values.append(mixed(items, 2 * throw + 1))
        throw += 1
    return np.concatenate(times), np.concatenate(values)


def signature(items: np.ndarray, weights: np.ndarray | None = None, size: int = BANDS * ROWS) -> np.ndarray:
    """The hash of the earliest dart at each of ``size`` coordinates; nothing for an empty set.

    Without ``weights`` every item weighs 1, and the similarity is the plain
    Jaccard similarity of the sets.
    """
    if not len(items):
        return items
    weights = np.ones(len(items)) if weights is None else weights
    deadline = size * (np.log(size) + 2) / weights.sum()
    while True:
        time, value = darts(items, weights, deadline)
        place = (value % np.uint64(size)).astype(np.int64)
        latest_first = np.lexsort((value, time))[::-1]
        found, hit = np.zeros(size, dtype=np.uint64), np.zeros(size, dtype=bool)
        found[place[latest_first]] = value[latest_first]  # the earliest is written last
        hit[place] = True
        if hit.all():
            return found
        deadline *= 2


def long_lists(lists: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, lists)]).astype(np.int32)
    flat = np.concatenate([np.zeros(0, dtype=np.uint64), *lists]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


@F.arrow_udf(T.ArrayType(T.LongType()))
def shingle_set(texts: pa.Array) -> pa.Array:
    """The hashes of each text's distinct shingles."""
    hashes = WordHashes()
    return long_lists([shingles(t.as_py() or "", hashes) for t in texts])


@F.arrow_udf(T.ArrayType(T.LongType()))
def band_hashes(texts: pa.Array) -> pa.Array:
    """One hash for each band of each text's signature; none for a text without words."""
    hashes, out = WordHashes(), []
    for t in texts:
        rows = signature(shingles(t.as_py() or "", hashes)).reshape(-1, ROWS)
        total = np.arange(len(rows), dtype=np.uint64)
        for i in range(ROWS):
            total = mixed(total ^ rows[:, i], i)
        out.append(total)
    return long_lists(out)


def text_key(text: Column | str) -> Column:
    """A key that only equal texts share; null counts as empty."""
    return F.md5(F.encode(F.coalesce(text, F.lit("")), "UTF-8"))


def candidates(signed: DataFrame) -> DataFrame:
    """Pairs of texts to compare: each text with the first and the last one of each of its bands' groups.

    First and last go by a hash of the text. The groups are summed up before
    the shuffle, so one that holds most texts is no larger than others.
    """
    bands = signed.dropDuplicates(["key"]).select("key", F.explode("bands").alias("band"))
    place = F.struct(F.xxhash64("key").alias("hash"), "key")
    groups = bands.groupBy("band").agg(F.min(place)["key"].alias("first"), F.max(place)["key"].alias("last")).where("first != last")
    heads = groups.select("band", F.explode(F.array("first", "last")).alias("head"))
    pairs = bands.join(heads, "band").where(F.col("key") != F.col("head"))
    return pairs.select(F.least("key", "head").alias("a"), F.greatest("key", "head").alias("b")).distinct()


def shingle_sets(documents: DataFrame, pairs: DataFrame, text: str) -> DataFrame:
    """The ``key`` and the shingles (``items``) of every text in the pairs."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    texts = documents.select(text_key(F.col(text)).alias("key"), F.col(text).alias("_text")).join(wanted, "key", "left_semi")
    return texts.dropDuplicates(["key"]).select("key", shingle_set("_text").alias("items"))


def similar_pairs(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose shingle sets have at least the threshold's Jaccard similarity."""
    one, two = [sets.select(F.col("key").alias(k), F.col("items").alias(f"{k}_items")) for k in "ab"]
    both = F.size(F.array_intersect("a_items", "b_items"))
    similarity = both / (F.size("a_items") + F.size("b_items") - both)
    return pairs.join(one, "a").join(two, "b").where(similarity >= threshold).select("a", "b")


def unsettled(pairs: DataFrame, sets: DataFrame, classes: DataFrame) -> DataFrame:
    """The sets, with their ``class``, of all texts that share a band with a text of another class.

    Two such texts differ in class from each other, so one of them differs from
    the first text of their group, with which it was compared: the classes of
    all compared pairs that lie in two classes hold them both.
    """
    ends = pairs
    for k in "ab":
        own = classes.select(F.col("node").alias(k), F.col("component").alias(f"{k}_class"))
        ends = ends.join(own, k, "left").withColumn(f"{k}_class", F.coalesce(f"{k}_class", k))
    apart = ends.where("a_class != b_class").select(F.explode(F.array("a_class", "b_class")).alias("class")).distinct()
    classed = sets.join(classes.withColumnRenamed("node", "key"), "key", "left").withColumn("class", F.coalesce("component", "key"))
    return classed.join(apart, "class", "left_semi").select("key", "class", "items")


def differences(texts: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Each text as what sets it apart from its group: the items it has beside the group's usual ones, and those it lacks.

    An item is usual if more than half of the group's texts have it, so copies
    of a template, or texts that share a long passage, are left with their own
    words. Texts a and b of any sizes are near duplicates if they differ in at
    most ``(1 - t) / (1 + t)`` of ``a + b`` items. ``excess`` is the number of
    differences from the usual items beyond that share of the text's own size:
    two texts whose excesses add up to 0 or less are near duplicates for
    certain, and any others must have more than half that sum of differences in
    common. ``low`` is the lowest excess in the group, of the text ``lowest``.
    """
    grouped = texts.join(groups.select(F.col("node").alias("key"), F.col("component").alias("group")), "key")
    sizes = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("texts"))
    counts = grouped.select("group", F.explode("items").alias("item")).groupBy("group", "item").agg(F.count(F.lit(1)).alias("n"))
    # Most items of a large group stand in one text only and go before the join.
    usual = counts.where("n > 1").join(sizes, "group").where("2 * n > texts").groupBy("group").agg(F.collect_list("item").alias("usual"))
    both = grouped.join(usual, "group", "left").withColumn("usual", F.coalesce("usual", F.array().cast("array<bigint>")))
    apart = F.concat(F.array_except("items", "usual"), F.array_except("usual", "items"))
    allowed = F.size("items") * ((1 - threshold) / (1 + threshold))
    found = stored(both.select("key", "class", "group", apart.alias("apart"), (F.size(apart) - allowed).alias("excess")), "differences")
    lowest = found.groupBy("group").agg(F.min(F.struct("excess", "key", "class")).alias("lowest"))
    return found.join(lowest, "group").select(
        "key", "class", "group", "apart", "excess", F.col("lowest.excess").alias("low"), F.col("lowest.key").alias("lowest"), F.col("lowest.class").alias("lowest_class")
    )


def rare_candidates(texts: DataFrame) -> DataFrame:
    """All pairs of a group's texts that may be near duplicates, but for those that ``certain`` links connect.

    With the differences of all texts in one order, the first one that a pair
    shares has at least as many places from it to the end of either text as the
    pair must share. Differences that stand in one class only come first, then
    the rarest, so few texts meet there. One text of each pair is not ``near``
    the lowest one, which bounds what the other must share.
    """
    near = F.col("excess") + F.col("low") <= SLACK
    joined = texts.where(near).select("group", "class").distinct().withColumn("joined", F.lit(True))
    classed = texts.withColumn("near", near).join(joined, ["group", "class"], "left")
    classed = classed.withColumn("class", F.when(F.col("joined"), F.col("lowest_class")).otherwise(F.col("class")))
    places = classed.select("group", "class", "key", "near", "excess", "low", F.explode("apart").alias("item"))
    counts = places.groupBy("group", "item").agg(F.count(F.lit(1)).alias("n"), F.min("class").alias("one"), F.max("class").alias("other"))
    common = places.join(counts.where("one != other").select("group", "item", "n"), ["group", "item"])
    text = ["group", "class", "key", "near", "excess", "low"]
    ordered = common.groupBy(*text).agg(F.sort_array(F.collect_list(F.struct("n", "item")), asc=False).alias("items"))
    ranked = stored(ordered.select(*text, F.posexplode("items.item").alias("left", "item")).withColumn("left", F.col("left") + 1), "rare-shingles")
    reach = lambda least: F.col("left") >= (F.col("excess") + least) / 2 - SLACK
    far, any_text = [
        rows.select("group", "item", *[F.col(c).alias(f"{k}_{c}") for c in ("key", "class", "near", "excess", "left")])
        for k, rows in (("a", ranked.where(~F.col("near") & reach(F.col("low")))), ("b", ranked.where(reach(F.abs("low")))))
    ]
    enough = F.least("a_left", "b_left") >= (F.col("a_excess") + F.col("b_excess")) / 2 - SLACK
    once = F.col("b_near") | (F.col("a_key") < F.col("b_key"))
    pairs = far.join(any_text, ["group", "item"]).where((F.col("a_class") != F.col("b_class")) & once & enough)
    return pairs.select(F.least("a_key", "b_key").alias("a"), F.greatest("a_key", "b_key").alias("b")).distinct()


def near_duplicate_texts(documents: DataFrame, threshold: float = THRESHOLD, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The ``doc_id`` and text ``key`` of every document, and the ``class`` of every key that has near duplicates."""
    signed = stored(documents.select("doc_id", text_key(F.col(text)).alias("key"), band_hashes(F.col(text)).alias("bands")), "signatures")
    pairs = stored(candidates(signed), "candidates")
    sets = stored(shingle_sets(documents, pairs, text), "shingles")
    classes = components(similar_pairs(pairs, sets, threshold))
    rest = stored(unsettled(pairs, sets, classes), "unsettled")
    if not rest.isEmpty():
        apart = stored(differences(rest, components(pairs), threshold), "apart")
        certain = apart.where(F.col("excess") + F.col("low") <= SLACK).select(F.col("key").alias("a"), F.col("lowest").alias("b"))
        more = similar_pairs(rare_candidates(apart), rest, threshold).unionByName(certain)
        classes = components(more.unionByName(classes.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    return signed.select("doc_id", "key"), classes.select(F.col("node").alias("key"), F.col("component").alias("class"))


def near_duplicates(documents: DataFrame, threshold: float = THRESHOLD, text: str = "text") -> DataFrame:
    """One row for each document: ``doc_id``, ``class_id`` (the lowest id of its class) and ``class_size``."""
    keys, classes = near_duplicate_texts(documents, threshold, text)
    classed = keys.join(classes, "key", "left").select("doc_id", F.coalesce("class", "key").alias("class"))
    sizes = classed.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return classed.join(sizes, "class").select("doc_id", "class_id", "class_size")


def without_near_duplicates(documents: DataFrame, threshold: float = THRESHOLD, text: str = "text") -> DataFrame:
    """One document of each class: of the texts the first by key, of its documents the one with the lowest id."""
    keys, classes = near_duplicate_texts(documents, threshold, text)
    others = classes.where(F.col("key") != F.col("class")).select("key")
    key, chosen_id, copies = unused(documents, "_key", "_id", "_rows")
    rows = keys.groupBy("key", "doc_id").agg(F.count(F.lit(1)).alias("copies"))
    first = rows.groupBy("key").agg(F.min(F.struct("doc_id", "copies")).alias("first")).join(others, "key", "left_anti")
    chosen = first.select(F.col("key").alias(key), F.col("first.doc_id").alias(chosen_id), F.col("first.copies").alias(copies))
    same = (text_key(documents[text]) == F.col(key)) & documents["doc_id"].eqNullSafe(F.col(chosen_id))
    kept = documents.join(chosen, same)
    once = kept.where(F.col(copies) == 1).select(documents.columns)
    repeated = kept.where(F.col(copies) > 1).dropDuplicates([key]).select(documents.columns)
    return once.unionByName(repeated)
