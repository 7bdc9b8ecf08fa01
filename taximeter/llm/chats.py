"""Chat formatting of logged conversations, without the snapshots that longer ones repeat.

Chat services log a conversation again after every turn, so most logged
conversations are the beginning of another. A rolling hash over its turns
stands for every beginning of a conversation; a conversation whose whole hash
is the hash of a shorter part of another one is dropped by an anti-join, and of
equal conversations the one with the lowest id stays. The rest is rendered.

Only hashes take part in the search; texts are shuffled once, to be rendered. A
conversation may be of any length: its turns are hashed and rendered in blocks
of neighbouring turn numbers, so none has to fit in one task.

Repeated rows of a turn count once. Different rows with the same turn number
are turns of their own, in the order of their hashes. Rows without a turn
number come last in their conversation, in the same order. A null conversation
id is an id of its own; null roles and texts are empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taximeter.llm.tables import stored

TURNS_PER_PART = 512
# The block of rows without a turn number, after all others.
LAST = 1 << 62
SEEDS = (1, 2)


def in_blocks(turns: DataFrame, size: int = TURNS_PER_PART) -> DataFrame:
    """The turns with a key of their conversation that is never null, their block and their hashes."""
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return said.select(
        "*",
        F.coalesce(F.concat(F.lit("id "), F.col("conv_id").cast("string")), F.lit("")).alias("_conv"),
        F.coalesce(F.floor(F.col("turn") / size), F.lit(LAST)).alias("_block"),
        *[F.xxhash64(F.lit(seed), "role", "text").alias(f"_t{seed}") for seed in SEEDS],
    )


def prefix_hashes(blocks: DataFrame) -> DataFrame:
    """Every turn's ``place`` in its conversation (from 1) and the hash of the conversation up to it.

    A prefix's hash is the exclusive or of its turns' hashes, each taken with
    its place, so blocks of turns can be summed up first and only their totals
    are run through in order.
    """
    key = ["_conv", "_block"]
    before = Window.partitionBy("_conv").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*key).orderBy("turn", "_t1", "_t2")
    turns = stored(blocks.select("conv_id", *key, "turn", "_t1", "_t2").distinct(), "chat-turns")

    sizes = turns.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(*key, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"), F.sum("_n").over(Window.partitionBy("_conv")).alias("n_turns"))
    placed = turns.withColumn("_row", F.row_number().over(within)).join(starts, key).withColumn("place", F.col("_start") + F.col("_row"))
    placed = placed.select("conv_id", *key, "place", "n_turns", *[F.xxhash64("place", f"_t{s}").alias(f"_h{s}") for s in SEEDS])

    sums = placed.groupBy(*key).agg(*[F.bit_xor(f"_h{s}").alias(f"_b{s}") for s in SEEDS])
    running = sums.select(*key, *[F.coalesce(F.bit_xor(f"_b{s}").over(before), F.lit(0).cast("long")).alias(f"_s{s}") for s in SEEDS])
    upto = Window.partitionBy(*key).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    hashes = placed.select("*", *[F.bit_xor(f"_h{s}").over(upto).alias(f"_p{s}") for s in SEEDS])
    return hashes.join(running, key).select(
        "conv_id", *key, "place", "n_turns", *[F.col(f"_p{s}").bitwiseXOR(F.col(f"_s{s}")).alias(f"hash{s}") for s in SEEDS]
    )


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """The keys of conversations that no other one continues, one of each group of equals."""
    same = ["place", "hash1", "hash2"]
    whole = prefixes.where(F.col("place") == F.col("n_turns")).groupBy(*same)
    whole = whole.agg(F.min_by("_conv", F.struct(F.isnull("conv_id"), "conv_id")).alias("_conv"), F.count(F.lit(1)).alias("n_copies"))
    longer = prefixes.where(F.col("place") < F.col("n_turns")).select(*same).distinct()
    return whole.join(longer, same, "left_anti").select("_conv", "n_copies", F.col("place").alias("n_turns"))


def render_conversations(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Render the maximal conversations, in parts of ``turns_per_part`` neighbouring turn numbers.

    Returns ``conv_id``, ``part`` (from 0), ``n_turns`` and ``n_copies`` of the
    whole conversation, and ``text``; joining the parts in order gives the
    conversation.
    """
    blocks = in_blocks(turns, turns_per_part)
    prefixes = stored(prefix_hashes(blocks), "chat-prefixes")
    kept = prefixes.select("_conv", "_block").distinct().join(maximal_conversations(prefixes), "_conv")
    part = F.row_number().over(Window.partitionBy("_conv").orderBy("_block")) - 1
    kept = stored(kept.withColumn("part", part.cast("long")), "chat-parts")
    # Joined and grouped by the same two columns, the texts are shuffled once and a long conversation is spread.
    line = F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n"))
    lines = F.sort_array(F.collect_set(F.struct("turn", "_t1", "_t2", line.alias("line"))))
    return (
        blocks.join(kept, ["_conv", "_block"])
        .groupBy("_conv", "_block", "conv_id", "part", "n_turns", "n_copies")
        .agg(lines.alias("_lines"))
        .select("conv_id", "part", "n_turns", "n_copies", F.array_join(F.transform("_lines", lambda x: x["line"]), "").alias("text"))
    )
