"""Sharding by weighted rendezvous hashing of stable record keys.

Every shard draws a number from the record's key and the record goes to the
shard with the highest draw. The draws of one shard do not depend on the
others, so a new shard only takes records over (about its share of them) and a
removed one only gives its own away. A shard of weight 2 gets twice the
records of a shard of weight 1.

Null keys are treated as one key of their own. Records with equal keys share a
shard, whatever else they hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taximeter.llm.tables import stored, unused


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of a record key.

    The draw is ``-weight / ln(u)`` with ``u`` uniform in (0, 1) from a hash of
    the key and the shard number: the highest of these is shard ``i`` with
    probability ``weight_i / sum(weights)``.
    """
    if not weights or any(not w > 0 for w in weights):
        raise ValueError("shards need positive weights")
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights)])

    def draw(shard: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard["shard"]), 11)
        uniform = (bits.cast("double") + 0.5) * F.lit(2.0**-53)
        return F.struct((-shard["weight"] / F.ln(uniform)).alias("draw"), shard["shard"].alias("shard"))

    return F.array_max(F.transform(shards, draw))["shard"]


def with_slots(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in a column that replaces any of that name.

    No task ever holds a whole shard: the rows are stored once with the number
    of the task that wrote them, each (shard, task) part is numbered on its own,
    and a running sum over the small table of part sizes gives its first slot.
    """
    part, row, count, start = unused(rows, "_part", "_row", "_rows", "_first")
    parts = stored(rows.withColumn(part, F.spark_partition_id()), "shard-slots")
    before = Window.partitionBy(shard).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy(shard, part).agg(F.count(F.lit(1)).alias(count))
    first = sizes.select(shard, part, F.coalesce(F.sum(count).over(before), F.lit(0)).alias(start))
    within = Window.partitionBy(shard, part).orderBy(*rows.columns)
    return (
        parts.withColumn(row, F.row_number().over(within))
        .join(first, [shard, part])
        .select(*[c for c in rows.columns if c != slot], (F.col(start) + F.col(row) - 1).cast("long").alias(slot))
    )
