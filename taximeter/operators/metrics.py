"""Business metrics: headline numbers over the fact rows or over a mart.

Metrics that are not additive across groups (distinct taxis, mean fare) are
taken from trip rows; additive ones roll up a mart, which is far smaller than
the trips it summarises. Shares divide by a one-row total that enters as a
scalar subquery, so no global window pulls rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taximeter.operators.marts import clean, money_total, taxi_count, trip_count, whole_total


def share(part: Column, whole: Column) -> Column:
    """part / whole as a double; NULL when the whole is 0 or NULL."""
    return F.try_divide(part.cast("double"), F.nullif(whole.cast("double"), F.lit(0.0)))


def total_revenue(trips: DataFrame) -> DataFrame:
    return trips.where(clean()).agg(money_total("trip_total").alias("total_revenue"))


def total_trips(trips: DataFrame) -> DataFrame:
    return trips.where(clean()).agg(trip_count().alias("total_trips"))


def avg_fare(trips: DataFrame) -> DataFrame:
    """Mean of non-null fares of clean trips, as a double; NULL when there are none."""
    return trips.where(clean()).agg(
        F.try_divide(F.sum("fare").cast("double"), F.count("fare").cast("double")).alias("avg_fare")
    )


def active_taxis(trips: DataFrame) -> DataFrame:
    """Distinct taxis over the whole period, outliers included."""
    return trips.agg(taxi_count().alias("active_taxis"))


def total_tips(trips: DataFrame) -> DataFrame:
    return trips.where(clean()).agg(money_total("tips").alias("total_tips"))


def outlier_rate(trips: DataFrame) -> DataFrame:
    """100 * outliers / rows as an unrounded double; NULL on no rows."""
    return trips.agg(
        F.try_divide(
            F.lit(100.0) * F.coalesce(F.sum("is_outlier"), F.lit(0)),
            F.nullif(F.count(F.lit(1)), F.lit(0)).cast("double"),
        ).alias("outlier_rate")
    )


def trips_by_hour(hourly: DataFrame) -> DataFrame:
    return hourly.groupBy("trip_hour").agg(whole_total("total_trips").alias("total_trips"))


def trips_by_weekday(hourly: DataFrame) -> DataFrame:
    return hourly.groupBy("trip_weekday").agg(whole_total("total_trips").alias("total_trips"))


def payment_mix(payments: DataFrame) -> DataFrame:
    """Each payment type's share of clean trips and of revenue."""
    totals = payments.select(
        F.struct(F.sum("total_trips").alias("trips"), F.sum("total_revenue").alias("revenue"))
    ).scalar()
    all_trips, all_revenue = totals.getField("trips"), totals.getField("revenue")
    by_type = payments.groupBy("payment_type").agg(
        whole_total("total_trips").alias("total_trips"),
        money_total("total_revenue").alias("total_revenue"),
    )
    return by_type.select(
        "payment_type",
        "total_trips",
        "total_revenue",
        share(F.col("total_trips"), all_trips).alias("trip_share"),
        share(F.col("total_revenue"), all_revenue).alias("revenue_share"),
    )


def revenue_by_company(payments: DataFrame) -> DataFrame:
    return payments.groupBy("company").agg(money_total("total_revenue").alias("total_revenue"))


def revenue_by_pickup(zones: DataFrame) -> DataFrame:
    return zones.groupBy("pickup_community_area").agg(
        money_total("total_revenue").alias("total_revenue")
    )


def trips_by_dropoff(zones: DataFrame) -> DataFrame:
    return zones.groupBy("dropoff_community_area").agg(
        whole_total("total_trips").alias("total_trips")
    )


__all__ = [
    "active_taxis",
    "avg_fare",
    "outlier_rate",
    "payment_mix",
    "revenue_by_company",
    "revenue_by_pickup",
    "share",
    "total_revenue",
    "total_tips",
    "total_trips",
    "trips_by_dropoff",
    "trips_by_hour",
    "trips_by_weekday",
]
