"""Tables behind the dashboards: headline figures, series, mixes and maps.

Most roll up a mart. Joins to the area coordinates are left to adaptive
execution: the coordinates table has one row per area, so the runtime sees its
real size and broadcasts it when it is small, with a shuffle join beyond that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taximeter.operators.marts import clean, money_total, taxi_count, trip_count, whole_total
from taximeter.operators.metrics import share

WEEKDAYS = list(range(7))  # Monday 0 to Sunday 6
REVENUE_COMPONENTS = ["fare", "tips", "extras", "tolls"]
REVENUE_DRIVERS = ["total_trips", "active_taxis", "total_trip_miles", "total_trip_seconds"]


def scorecard(trips: DataFrame) -> DataFrame:
    """One row of headline figures over clean trips."""
    return trips.where(clean()).agg(
        money_total("trip_total").alias("total_revenue"),
        trip_count().alias("total_trips"),
        taxi_count().alias("active_taxis"),
        whole_total("trip_seconds").alias("total_trip_seconds"),
        money_total("tips").alias("total_tips"),
    )


def daily_series(trips: DataFrame) -> DataFrame:
    """Per date: revenue, mean fare over the trips themselves, and active taxis."""
    return (
        trips.where(clean() & F.col("trip_date").isNotNull())
        .groupBy("trip_date")
        .agg(
            money_total("trip_total").alias("total_revenue"),
            F.try_divide(F.sum("fare").cast("double"), F.count("fare").cast("double")).alias("avg_fare"),
            taxi_count().alias("active_taxis"),
        )
    )


def revenue_components(daily: DataFrame) -> DataFrame:
    """Per date and component: the amount and its share of the four amounts' sum."""
    amounts = {c: F.col(f"total_{c}") for c in REVENUE_COMPONENTS}
    whole = sum(amounts.values(), F.lit(0))
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("component"),
                amount.alias("amount"),
                share(amount, whole).alias("share"),
            )
            for c, amount in amounts.items()
        ]
    )
    return daily.select("trip_date", F.inline(rows))


def revenue_drivers(daily: DataFrame) -> DataFrame:
    """Pearson correlation of daily revenue with each driver, over all dates."""
    revenue = F.col("total_revenue").cast("double")

    def pearson(c: str) -> Column:
        r = F.corr(F.col(c).cast("double"), revenue)
        return F.when(~F.isnan(r), r)

    stats = daily.agg(
        F.count(F.lit(1)).alias("n_days"), *[pearson(c).alias(c) for c in REVENUE_DRIVERS]
    )
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("driver"), F.col(c).alias("correlation"))
            for c in REVENUE_DRIVERS
        ]
    )
    return stats.select(F.inline(rows), "n_days").select("driver", "correlation", "n_days")


def demand_heatmap(hourly: DataFrame) -> DataFrame:
    """Per start hour, each weekday's share of all clean trips; empty cells are 0."""
    grand = hourly.select(F.sum("total_trips")).scalar()
    cells = hourly.groupBy("trip_hour").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("trip_weekday") == d, F.col("total_trips"))), F.lit(0)).alias(
                f"n_{d}"
            )
            for d in WEEKDAYS
        ]
    )
    return cells.select(
        "trip_hour",
        *[F.coalesce(share(F.col(f"n_{d}"), grand), F.lit(0.0)).alias(f"weekday_{d}") for d in WEEKDAYS],
    )


def company_payment_mix(payments: DataFrame) -> DataFrame:
    """Within each company, each payment type's share of its clean trips."""
    pairs = payments.groupBy("company", "payment_type").agg(
        whole_total("total_trips").alias("total_trips")
    )
    per_company = pairs.groupBy("company").agg(F.sum("total_trips").alias("company_trips"))
    return pairs.join(per_company, "company").select(
        "company",
        "payment_type",
        "total_trips",
        share(F.col("total_trips"), F.col("company_trips")).alias("share"),
    )


def _sides(zones: DataFrame) -> DataFrame:
    """Each zone row twice: once by its pickup area, once by its dropoff area."""
    sides = F.array(
        F.struct(
            F.lit("pickup").alias("side"),
            F.col("pickup_community_area").alias("community_area"),
        ),
        F.struct(
            F.lit("dropoff").alias("side"),
            F.col("dropoff_community_area").alias("community_area"),
        ),
    )
    return zones.select(F.inline(sides), "total_trips", "total_revenue")


def zone_map(zones: DataFrame, coords: DataFrame) -> DataFrame:
    """Trips and revenue per side and area, with the area's mean coordinates."""
    totals = _sides(zones).groupBy("side", "community_area").agg(
        whole_total("total_trips").alias("total_trips"),
        money_total("total_revenue").alias("total_revenue"),
    )
    located = coords.select(
        "community_area",
        F.col("avg_latitude").alias("latitude"),
        F.col("avg_longitude").alias("longitude"),
    )
    return totals.join(located, "community_area", "left").select(
        "side", "community_area", "total_trips", "total_revenue", "latitude", "longitude"
    )


def zone_balance(zones: DataFrame) -> DataFrame:
    """Per area, dropoffs minus pickups; receivers gain trips, generators lose them."""
    sides = _sides(zones)
    per_area = sides.groupBy("community_area").agg(
        whole_total("total_trips", F.col("side") == "pickup").alias("pickups"),
        whole_total("total_trips", F.col("side") == "dropoff").alias("dropoffs"),
    )
    net = F.col("dropoffs") - F.col("pickups")
    return per_area.select(
        "community_area",
        "pickups",
        "dropoffs",
        net.alias("net"),
        F.when(net > 0, "receiver").when(net < 0, "generator").otherwise("balanced").alias("role"),
    )


def zone_geo_join(zones: DataFrame, coords: DataFrame) -> DataFrame:
    """Each area pair's totals with the mean coordinates of both areas."""
    pickup = coords.select(
        F.col("community_area").alias("pickup_community_area"),
        F.col("avg_latitude").alias("pickup_latitude"),
        F.col("avg_longitude").alias("pickup_longitude"),
    )
    dropoff = coords.select(
        F.col("community_area").alias("dropoff_community_area"),
        F.col("avg_latitude").alias("dropoff_latitude"),
        F.col("avg_longitude").alias("dropoff_longitude"),
    )
    return (
        zones.select("pickup_community_area", "dropoff_community_area", "total_trips", "total_revenue")
        .join(pickup, "pickup_community_area", "left")
        .join(dropoff, "dropoff_community_area", "left")
        .select(
            "pickup_community_area",
            "dropoff_community_area",
            "total_trips",
            "total_revenue",
            "pickup_latitude",
            "pickup_longitude",
            "dropoff_latitude",
            "dropoff_longitude",
        )
    )


def mart_reconciliation(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per date, daily and summed hourly trips and revenue, and whether they agree."""
    d = daily.select(
        "trip_date",
        F.col("total_trips").alias("daily_trips"),
        F.col("total_revenue").alias("daily_revenue"),
    )
    h = hourly.groupBy("trip_date").agg(
        F.sum("total_trips").cast("bigint").alias("hourly_trips"),
        money_total("total_revenue").alias("hourly_revenue"),
    )
    both = d.join(h, "trip_date", "full_outer")
    agrees = F.coalesce(
        (F.col("daily_trips") == F.col("hourly_trips")) & (F.col("daily_revenue") == F.col("hourly_revenue")),
        F.lit(False),
    )
    return both.select(
        "trip_date", "daily_trips", "hourly_trips", "daily_revenue", "hourly_revenue", agrees.alias("agrees")
    )
