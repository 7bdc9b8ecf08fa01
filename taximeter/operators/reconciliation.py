"""Fare reconciliation: how far trip totals are from the sum of their parts.

The feed's totals often include a flat surcharge it does not itemise. These
counts test that hypothesis in exact decimals: a residual of exactly the
tolerance is within it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taximeter.functions import rules

RESIDUAL = "decimal(14,2)"


def surcharge_mismatch(
    trips: DataFrame, surcharge: Decimal = rules.SURCHARGE, tolerance: Decimal = rules.TOTAL_TOLERANCE
) -> DataFrame:
    """Trips whose total is still off by more than the tolerance after the surcharge."""
    residual = F.abs(rules.total_residual(surcharge))
    return trips.agg(F.count_if(residual > F.lit(tolerance)).alias("mismatch_count"))


def surcharge_overshoot(
    trips: DataFrame, surcharge: Decimal = rules.SURCHARGE, tolerance: Decimal = rules.TOTAL_TOLERANCE
) -> DataFrame:
    """Trips whose parts plus the surcharge exceed the total by more than the tolerance."""
    residual = rules.total_residual(surcharge)
    return trips.agg(F.count_if(residual < -F.lit(tolerance)).alias("overshoot_count"))


def residual_top10(
    trips: DataFrame,
    surcharge: Decimal = rules.SURCHARGE,
    tolerance: Decimal = rules.TOTAL_TOLERANCE,
    top: int = 10,
) -> DataFrame:
    """The most frequent absolute residuals among mismatched trips, ties by value.

    A grouped count (partial per task) then a top-k: Spark plans
    ``TakeOrderedAndProject``, which keeps ``top`` rows per task.
    """
    residual = F.abs(rules.total_residual(surcharge))
    return (
        trips.select(residual.cast(RESIDUAL).alias("diff"))
        .where(F.col("diff") > F.lit(tolerance))
        .groupBy("diff")
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy(F.desc("trips"), F.asc("diff"))
        .limit(top)
    )
