"""The five summary tables ("marts") and the daily outlier count.

Each mart is one hash aggregate over staged (or fact) trips: a partial
aggregate per task, one shuffle on the mart key, a final aggregate. Clean rows
are those with ``is_outlier = 0``. Shared measures:

* ``total_trips`` counts non-null ``trip_id``;
* ``active_taxis`` is the number of distinct non-null ``taxi_id``, not an estimate;
* ``total_revenue`` sums ``trip_total``; any other ``total_x`` sums ``x``;
  sums skip NULLs and are 0 when every value is NULL.

Group keys never include NULL: a trip with no date (or payment type, or
company) is left out of marts keyed on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taximeter.schemas import MONEY_SUM

OUTSIDE_CITY = -1  # community area given to trip ends with no area


CLEAN = "is_outlier = 0"


def clean() -> Column:
    """True for trips not flagged as outliers."""
    return F.expr(CLEAN)


def trip_count(condition: Column | None = None) -> Column:
    """Non-null trip ids, optionally only where ``condition`` holds."""
    trip = F.col("trip_id")
    return F.count(trip if condition is None else F.when(condition, trip))


def taxi_count(condition: str = "true") -> Column:
    """Distinct non-null taxi ids, optionally only where ``condition``, in SQL, holds.

    Taxis are told apart by 128 bits of their id's SHA-256, so the long ids are not
    shuffled. The FILTER clause makes Spark count them apart from the other
    measures, which would else be shuffled once for each taxi of a group.
    """
    taxi = "substring(unhex(sha2(taxi_id, 256)), 1, 16)"
    return F.expr(f"count(DISTINCT {taxi}) FILTER (WHERE taxi_id IS NOT NULL AND {condition})")


def money_total(name: str, condition: Column | None = None) -> Column:
    """Exact decimal sum of a money column as decimal(20,2); 0 when no value is non-null."""
    value = F.col(name) if condition is None else F.when(condition, F.col(name))
    return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_SUM)


def whole_total(name: str, condition: Column | None = None) -> Column:
    value = F.col(name) if condition is None else F.when(condition, F.col(name))
    return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")


# Decimal type used to add doubles exactly: any order of rows gives the same sum.
EXACT = "decimal(38,10)"
# Beyond this size a value no longer fits a decimal sum and is added as a double.
ORDINARY = 1e15


def decimal_part(value: Column) -> Column:
    """Exact sum of the values of ordinary size; NULL when there are none."""
    return F.sum(F.when(F.abs(value) < ORDINARY, value).cast(EXACT))


def double_part(value: Column) -> Column:
    """Sum of the extreme values, 0 when there are none."""
    return F.coalesce(F.sum(F.when(F.abs(value) >= ORDINARY, value)), F.lit(0.0))


def double_total(name: str, condition: Column | None = None) -> Column:
    """Sum of a double column, 0 when all are NULL, independent of row order.

    Values are added as decimals (exact to 1e-10) and the total converted back,
    so repartitioning or rerunning never changes the last digits.
    """
    value = F.col(name) if condition is None else F.when(condition, F.col(name))
    return F.coalesce(decimal_part(value).cast("double"), F.lit(0.0)) + double_part(value)


def double_mean(name: str) -> Column:
    """Mean of a double column, independent of row order (see ``double_total``)."""
    value, count = F.col(name), F.count(name)
    ordinary = F.coalesce((decimal_part(value) / count).cast("double"), F.lit(0.0))
    return F.when(count > 0, ordinary + double_part(value) / count)


def daily_kpis(trips: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per date: clean-trip totals plus the date's outlier count over all rows.

    One fused aggregate replaces a clean aggregate joined to an outlier count;
    dates whose rows are all outliers are then dropped, as a join would.
    ``by`` adds leading group columns, e.g. one daily table per fetch run.
    """
    c = clean()
    return (
        trips.where(F.col("trip_date").isNotNull())
        .groupBy(*(by or []), "trip_date")
        .agg(
            trip_count(c).alias("total_trips"),
            taxi_count(CLEAN).alias("active_taxis"),
            money_total("trip_total", c).alias("total_revenue"),
            money_total("fare", c).alias("total_fare"),
            money_total("tips", c).alias("total_tips"),
            money_total("tolls", c).alias("total_tolls"),
            money_total("extras", c).alias("total_extras"),
            double_total("trip_miles", c).alias("total_trip_miles"),
            whole_total("trip_seconds", c).alias("total_trip_seconds"),
            whole_total("is_outlier").alias("outlier_count"),
            F.count_if(c).alias("_clean_rows"),
        )
        .where(F.col("_clean_rows") > 0)
        .drop("_clean_rows")
    )


def daily_outliers(trips: DataFrame) -> DataFrame:
    """Per non-null date: the number of rows flagged as outliers (0 when none)."""
    return (
        trips.where(F.col("trip_date").isNotNull())
        .groupBy("trip_date")
        .agg(whole_total("is_outlier").alias("outlier_count"))
    )


def hourly_kpis(trips: DataFrame) -> DataFrame:
    """Per date and start hour, clean trips; hours without trips have no row."""
    return (
        trips.where(clean() & F.col("trip_date").isNotNull())
        .groupBy("trip_date", "trip_hour")
        .agg(
            F.min("trip_weekday").alias("trip_weekday"),
            trip_count().alias("total_trips"),
            taxi_count().alias("active_taxis"),
            money_total("trip_total").alias("total_revenue"),
            money_total("fare").alias("total_fare"),
            money_total("tips").alias("total_tips"),
            money_total("tolls").alias("total_tolls"),
            money_total("extras").alias("total_extras"),
            whole_total("trip_seconds").alias("total_trip_seconds"),
            double_total("trip_miles").alias("total_trip_miles"),
        )
    )


def zone_kpis(trips: DataFrame) -> DataFrame:
    """Per pickup and dropoff area pair, clean trips; a missing area is -1."""
    return (
        trips.where(clean())
        .select(
            F.coalesce("pickup_community_area", F.lit(OUTSIDE_CITY)).alias("pickup_community_area"),
            F.coalesce("dropoff_community_area", F.lit(OUTSIDE_CITY)).alias("dropoff_community_area"),
            "trip_id",
            "taxi_id",
            "trip_total",
            "fare",
            "trip_miles",
        )
        .groupBy("pickup_community_area", "dropoff_community_area")
        .agg(
            trip_count().alias("total_trips"),
            taxi_count().alias("active_taxis"),
            money_total("trip_total").alias("total_revenue"),
            money_total("fare").alias("total_fare"),
            double_total("trip_miles").alias("total_trip_miles"),
        )
    )


def trip_ends(trips: DataFrame) -> DataFrame:
    """Both ends of every trip as (community_area, latitude, longitude) rows.

    ``inline`` over a two-element array stacks the ends in one scan.
    """
    ends = F.array(
        F.struct(
            F.col("pickup_community_area").alias("community_area"),
            F.col("pickup_centroid_latitude").alias("latitude"),
            F.col("pickup_centroid_longitude").alias("longitude"),
        ),
        F.struct(
            F.col("dropoff_community_area").alias("community_area"),
            F.col("dropoff_centroid_latitude").alias("latitude"),
            F.col("dropoff_centroid_longitude").alias("longitude"),
        ),
    )
    return trips.select(F.inline(ends))


def zone_coords(trips: DataFrame) -> DataFrame:
    """Per area, mean centroid over every located trip end, outliers included."""
    return (
        trip_ends(trips)
        .dropna(subset=["community_area", "latitude", "longitude"])
        .groupBy("community_area")
        .agg(
            double_mean("latitude").alias("avg_latitude"),
            double_mean("longitude").alias("avg_longitude"),
        )
    )


# Collation under which company spellings differing only by case, accents or
# trailing spaces compare equal (leading spaces are trimmed first).
LOOSE_COMPANY = "UNICODE_CI_AI_RTRIM"


def payment_kpis(trips: DataFrame, keep_null_company: bool = False, merge_spellings: bool = False) -> DataFrame:
    """Per date, payment type and company (compared exactly), clean trips.

    Trips missing any key are left out. With ``keep_null_company`` a missing
    company is grouped as the empty name instead. With ``merge_spellings``
    spellings of one company that differ only by case, accents or edge spaces
    form one group, reported under its smallest spelling.
    """
    keys = ["trip_date", "payment_type", "company"]
    if keep_null_company:
        trips = trips.fillna({"company": ""})
    measures = [
        trip_count().alias("total_trips"),
        money_total("trip_total").alias("total_revenue"),
        money_total("tips").alias("total_tips"),
        money_total("fare").alias("total_fare"),
    ]
    rows = trips.where(clean()).dropna(subset=keys)
    if not merge_spellings:
        return rows.groupBy(*keys).agg(*measures)
    loose = F.collate(F.ltrim("company"), LOOSE_COMPANY).alias("_company")
    return (
        rows.groupBy("trip_date", "payment_type", loose)
        .agg(F.min("company").alias("company"), *measures)
        .select(*keys, *[m for m in ("total_trips", "total_revenue", "total_tips", "total_fare")])
    )


MART_BUILDERS = {
    "daily_kpis": daily_kpis,
    "hourly_kpis": hourly_kpis,
    "zone_kpis": zone_kpis,
    "zone_coords": zone_coords,
    "payment_kpis": payment_kpis,
}


def build_marts(trips: DataFrame) -> dict[str, DataFrame]:
    """All five marts over the same trips, by name."""
    return {name: build(trips) for name, build in MART_BUILDERS.items()}
