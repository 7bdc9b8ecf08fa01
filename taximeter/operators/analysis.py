"""Analyses over staged trips: per-taxi activity, estimates, fits and name variants.

All are aggregates with partial (map-side) aggregation, so a hot key such as
the placeholder cab is reduced to one row per task before any shuffle.
Estimates use Spark's sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), whose buffers have a fixed size per group.
"""

from __future__ import annotations

import unicodedata
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taximeter.operators.marts import clean, money_total, whole_total

PERCENTILES = (0.5, 0.9, 0.99)
# Values this close to a bound count as equal to it.
ROUNDING = 1e-6


def taxi_daily_activity(trips: DataFrame) -> DataFrame:
    """Per taxi and date, clean trips: count, revenue, seconds, first and last start."""
    return (
        trips.where(clean() & F.col("taxi_id").isNotNull() & F.col("trip_date").isNotNull())
        .groupBy("taxi_id", "trip_date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            money_total("trip_total").alias("revenue"),
            whole_total("trip_seconds").alias("seconds"),
            F.min("trip_start_timestamp").alias("first_start"),
            F.max("trip_start_timestamp").alias("last_start"),
        )
    )


def approx_active_taxis(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date with a clean trip, a HyperLogLog++ estimate of distinct clean taxis.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps every
    estimate well inside 5% of the exact count.
    """
    c = clean()
    return (
        trips.where(F.col("trip_date").isNotNull())
        .groupBy("trip_date")
        .agg(
            F.approx_count_distinct(F.when(c, F.col("taxi_id")), rsd).cast("double").alias(
                "active_taxis_estimate"
            ),
            F.count_if(c).alias("_clean"),
        )
        .where(F.col("_clean") > 0)
        .drop("_clean")
    )


def fare_percentiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per date, approximate 50th, 90th and 99th percentile fares of clean trips.

    ``percentile_approx`` returns one of the date's fares whose rank is within
    n / accuracy of the exact rank.
    """
    quantiles = F.percentile_approx("fare", list(PERCENTILES), accuracy)
    return (
        trips.where(clean() & F.col("fare").isNotNull() & F.col("trip_date").isNotNull())
        .groupBy("trip_date")
        .agg(F.count(F.lit(1)).alias("n_fares"), quantiles.alias("q"))
        .select(
            "trip_date",
            "n_fares",
            F.col("q")[0].alias("fare_p50"),
            F.col("q")[1].alias("fare_p90"),
            F.col("q")[2].alias("fare_p99"),
        )
    )


def fare_regression(trips: DataFrame) -> DataFrame:
    """Least-squares fit fare = intercept + per_mile * miles + per_second * seconds.

    One global aggregate gathers the means, variances and covariances (merged
    across tasks in Spark's numerically stable way); the 2x2 normal equations
    are then solved in the same row. No data reaches the driver.
    """
    rows = trips.where(
        clean() & F.col("fare").isNotNull() & F.col("trip_miles").isNotNull() & F.col("trip_seconds").isNotNull()
    ).select(
        F.col("fare").cast("double").alias("y"),
        F.col("trip_miles").cast("double").alias("x1"),
        F.col("trip_seconds").cast("double").alias("x2"),
    )
    m = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("my"),
        F.avg("x1").alias("m1"),
        F.avg("x2").alias("m2"),
        F.var_pop("x1").alias("v11"),
        F.var_pop("x2").alias("v22"),
        F.covar_pop("x1", "x2").alias("v12"),
        F.covar_pop("x1", "y").alias("v1y"),
        F.covar_pop("x2", "y").alias("v2y"),
        F.var_pop("y").alias("vyy"),
    )
    v11, v22, v12 = F.col("v11"), F.col("v22"), F.col("v12")
    det = v11 * v22 - v12 * v12
    # The fit is unique only when the two inputs are not collinear.
    solvable = (F.col("n") >= 3) & (det > F.lit(1e-12) * v11 * v22) & (det > 0)
    b1 = (F.col("v1y") * v22 - F.col("v2y") * v12) / det
    b2 = (F.col("v2y") * v11 - F.col("v1y") * v12) / det
    intercept = F.col("my") - b1 * F.col("m1") - b2 * F.col("m2")
    explained = b1 * F.col("v1y") + b2 * F.col("v2y")
    r2 = F.when(F.col("vyy") > 0, explained / F.col("vyy"))
    return m.select(
        F.when(solvable, intercept).alias("intercept"),
        F.when(solvable, b1).alias("per_mile"),
        F.when(solvable, b2).alias("per_second"),
        F.when(solvable, r2).alias("r2"),
        F.col("n").alias("n_rows"),
    )


def _name_folder():
    def fold_name(name: str | None) -> str | None:
        """Edge white space removed, compatibility-decomposed, marks dropped, lower-cased."""
        if name is None:
            return None
        decomposed = unicodedata.normalize("NFKD", name.strip())
        return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()

    return fold_name


# Built in a closure so that Spark ships the function itself to Python workers
# rather than a reference that needs this package installed there.
fold_name = _name_folder()


def company_variants(trips: DataFrame) -> DataFrame:
    """Company names that differ only by case, accents or edge spaces.

    Names are first counted per exact spelling (a partial aggregate), so the
    Python fold runs once per distinct spelling, not once per trip.
    """
    def fold_batch(names: pd.Series) -> pd.Series:
        return names.map(fold_name)

    folded = F.pandas_udf(fold_batch, T.StringType())
    spellings = trips.where(F.col("company").isNotNull()).groupBy("company").agg(
        F.count(F.lit(1)).alias("trips")
    )
    return (
        spellings.withColumn("folded_name", folded(F.col("company")))
        .groupBy("folded_name")
        .agg(
            F.array_sort(F.collect_list("company")).alias("spellings"),
            F.sum("trips").cast("bigint").alias("trips"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("_n") >= 2)
        .select("folded_name", "spellings", "trips")
    )


def revenue_alerts(daily: DataFrame, drop: str = "0.2", days: int = 7) -> DataFrame:
    """Days whose revenue lies more than ``drop`` below the mean of the ``days`` days before.

    Days without a row do not count. Every day is handed to the days after it,
    so no task sees the whole history; amounts are compared as exact decimals.
    """
    after = F.explode(F.sequence(F.lit(1), F.lit(days)))
    past = daily.select("trip_date", F.col("total_revenue").alias("past"), after.alias("later")).select(
        F.date_add("trip_date", F.col("later")).alias("trip_date"), "past"
    )
    sums = past.groupBy("trip_date").agg(F.sum("past").alias("sum"), F.count("past").alias("n"))
    share = F.lit(1 - Decimal(drop))
    mean = F.col("sum").cast("double") / F.col("n")
    low = (F.col("sum") > 0) & (F.col("total_revenue") * F.col("n").cast("decimal(4,0)") < F.col("sum") * share)
    return (
        daily.join(sums, "trip_date")
        .where(low)
        .select(
            "trip_date",
            "total_revenue",
            mean.alias("moving_average"),
            (100 * (F.col("total_revenue").cast("double") / mean - 1)).alias("change_pct"),
        )
    )


def statistical_outliers(trips: DataFrame, reach: float = 1.5) -> DataFrame:
    """Trips whose duration, distance or fare lies far outside the middle half of all trips.

    Quartiles are values of the data: the smallest that a quarter, or three
    quarters, of the non-null values do not exceed. A value is unusual more than
    ``reach`` times their distance beyond them. Equal values are counted before
    the shuffle, so finding the quartiles takes memory for the distinct values only.
    """
    measures = {"trip_seconds": "unusual_seconds", "trip_miles": "unusual_miles", "fare": "unusual_fare"}
    quartile = lambda c, p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY cast({c} as double))")
    quartiles = [F.struct(quartile(c, 0.25).alias("q1"), quartile(c, 0.75).alias("q3")).alias(c) for c in measures]
    bounds = trips.agg(F.struct(*quartiles)).scalar()

    def unusual(c: str) -> Column:
        q1, q3, value = F.col(f"_bounds.{c}.q1"), F.col(f"_bounds.{c}.q3"), F.col(c).cast("double")
        beyond = reach * (q3 - q1) + ROUNDING
        return F.coalesce((value < q1 - beyond) | (value > q3 + beyond), F.lit(False))

    flagged = trips.withColumn("_bounds", bounds).select("trip_id", *[unusual(c).alias(name) for c, name in measures.items()], "is_outlier")
    return flagged.where(" or ".join(measures.values()))


def complete_window(trips: DataFrame, min_rows: float | None = None, days: int = 60) -> DataFrame:
    """The latest complete date and the ``days``-day window ending on it.

    The latest date counts as complete when it has at least ``min_rows`` rows,
    by default half the median daily count. Daily counts are one row per date.
    """
    daily = trips.where(F.col("trip_date").isNotNull()).groupBy("trip_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    threshold: Column = (
        F.lit(float(min_rows)) if min_rows is not None else F.percentile("n", 0.5) / F.lit(2.0)
    )
    latest = daily.agg(
        F.max("trip_date").alias("latest"),
        F.max_by("n", "trip_date").alias("latest_rows"),
        threshold.alias("min_rows"),
    )
    dropped = F.coalesce(F.col("latest_rows") < F.col("min_rows"), F.lit(False))
    bounds = latest.select(
        F.when(dropped, F.date_sub("latest", 1)).otherwise(F.col("latest")).alias("window_end"),
        dropped.alias("latest_dropped"),
    ).select(
        F.date_sub("window_end", days - 1).alias("window_start"), "window_end", "latest_dropped"
    )
    b = bounds.select(F.struct("window_start", "window_end").alias("b")).scalar()
    in_window = daily.where(
        (F.col("trip_date") >= b.getField("window_start")) & (F.col("trip_date") <= b.getField("window_end"))
    ).select(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")).scalar()
    return bounds.select("window_start", "window_end", in_window.alias("trips"), "latest_dropped")
