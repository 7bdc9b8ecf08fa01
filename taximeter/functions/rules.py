"""Business rules as column expressions: outlier rules, derived ratios, residuals.

Every rule is strict: a NULL input triggers no rule (another rule still can).
Thresholds are parameters that default to the feed's documented limits.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from taximeter.functions.parsing import round4

MAX_TRIP_SECONDS = 10_800  # three hours
MAX_TRIP_MILES = 100
TOTAL_TOLERANCE = Decimal("0.10")
SURCHARGE = Decimal("0.50")


def outlier_rules(
    max_seconds: int = MAX_TRIP_SECONDS, max_miles: float = MAX_TRIP_MILES
) -> dict[str, Column]:
    """The four outlier rules by report name; each is NULL when its inputs are."""
    return {
        "trip_seconds_gt_3h": F.col("trip_seconds") > F.lit(max_seconds),
        "trip_miles_gt_100": F.col("trip_miles") > F.lit(max_miles),
        "negative_fare": F.col("fare") < F.lit(0),
        "end_before_start": F.col("trip_end_timestamp") < F.col("trip_start_timestamp"),
    }


def outlier_flag(**limits) -> Column:
    """1 when any rule holds, else 0; never NULL."""
    rules = list(outlier_rules(**limits).values())
    any_rule = rules[0]
    for rule in rules[1:]:
        any_rule = any_rule | rule
    return F.when(any_rule, F.lit(1)).otherwise(F.lit(0))


def revenue_per_mile() -> Column:
    """trip_total / trip_miles to 4 places when miles > 0, else NULL."""
    miles = F.col("trip_miles")
    return F.when(miles > 0, round4(F.col("trip_total").cast("double") / miles))


def tip_rate() -> Column:
    """tips / fare to 4 places when fare > 0, else NULL."""
    fare = F.col("fare")
    return F.when(fare > 0, round4(F.col("tips").cast("double") / fare.cast("double")))


def total_residual(surcharge: Decimal = Decimal("0")) -> Column:
    """trip_total minus its parts (and a surcharge) in exact decimals; NULL if any is."""
    parts = F.col("fare") + F.col("tips") + F.col("tolls") + F.col("extras")
    if surcharge:
        parts = parts + F.lit(surcharge)
    return F.col("trip_total") - parts
