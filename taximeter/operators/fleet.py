"""Where taxis are needed: trips without a passenger, idle taxis by hour, and expected demand.

All work on staged trips without outliers. A taxi's trips are put in order
within one date only, and hours are reduced to one row for each taxi before
they are counted, so a placeholder taxi that stands for many costs no more than
its trips of a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taximeter.functions.packing import packed
from taximeter.operators.analysis import complete_window
from taximeter.operators.marts import OUTSIDE_CITY, clean

FORECAST_DAYS = 7
HISTORY_WEEKS = 8
# Weeks of average demand that a cell's own history is blended with, as it is short.
PRIOR_WEEKS = 4.0


def empty_moves(trips: DataFrame) -> DataFrame:
    """From each area where trips end to each where the same taxi's next trip of that date begins: moves and mean minutes.

    Trips are ordered by start, end and id. Pairs that overlap in time are left
    out. A missing area is ``OUTSIDE_CITY``.
    """
    start, end = F.col("trip_start_timestamp"), F.col("trip_end_timestamp")
    day = Window.partitionBy("taxi_id", "trip_date").orderBy(start, end, "trip_id")
    following = F.lead(F.struct(start.alias("start"), F.coalesce("pickup_community_area", F.lit(OUTSIDE_CITY)).alias("area"))).over(day)
    known = trips.where(clean() & F.col("taxi_id").isNotNull() & start.isNotNull() & end.isNotNull())
    pairs = known.select(end.alias("end"), F.coalesce("dropoff_community_area", F.lit(OUTSIDE_CITY)).alias("from_area"), following.alias("next"))
    pairs = pairs.where(F.col("next.start") >= F.col("end"))
    seconds = (F.col("next.start") - F.col("end")).cast("interval second").cast("decimal(18,6)")
    moves = pairs.groupBy("from_area", F.col("next.area").alias("to_area")).agg(F.count(F.lit(1)).alias("moves"), F.sum(seconds).alias("seconds"))
    return moves.select("from_area", "to_area", "moves", (F.col("seconds").cast("double") / F.col("moves") / 60).alias("mean_minutes"))


def hour_number(date: Column, hour: Column) -> Column:
    """Clock hours since the first one of 1970, so that hours run on past midnight."""
    return F.unix_date(date) * 24 + hour


def idle_taxis(trips: DataFrame) -> DataFrame:
    """Per date and hour, the taxis on duty and those of them without a passenger.

    A taxi is on duty from the hour of its first start of a date to that of its
    last, and occupied in every hour that a trip of its reaches into, by its
    start and duration.
    """
    start = F.col("trip_start_timestamp")
    known = trips.where(clean() & F.col("taxi_id").isNotNull() & start.isNotNull()).withColumn("taxi_id", packed(F.col("taxi_id")))
    hour = hour_number(F.col("trip_date"), F.col("trip_hour"))
    into_hour = F.minute(start) * 60 + F.date_part(F.lit("SECOND"), start)
    last = F.ceil((into_hour + F.greatest(F.coalesce("trip_seconds", F.lit(0)), F.lit(0))) / 3600) - 1
    occupied = F.sequence(hour, hour + F.greatest(last, F.lit(0)).cast("int"))
    days = known.groupBy("taxi_id", "trip_date").agg(F.min(hour).alias("first"), F.max(hour).alias("last"))
    on_duty = days.select("taxi_id", F.explode(F.sequence("first", "last")).alias("hour"), F.lit(True).alias("duty"), F.lit(False).alias("busy"))
    busy = known.select("taxi_id", F.explode(occupied).alias("hour"), F.lit(False).alias("duty"), F.lit(True).alias("busy"))
    taxis = on_duty.unionByName(busy).groupBy("taxi_id", "hour").agg(F.bool_or("duty").alias("duty"), F.bool_or("busy").alias("busy")).where("duty")
    hours = taxis.groupBy("hour").agg(F.count(F.lit(1)).alias("taxis_on_duty"), F.count_if(~F.col("busy")).alias("idle_taxis"))
    date = F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int"))
    return hours.select(date.alias("trip_date"), (F.col("hour") % 24).cast("int").alias("trip_hour"), "taxis_on_duty", "idle_taxis")


def demand_forecast(trips: DataFrame, days: int = FORECAST_DAYS, weeks: int = HISTORY_WEEKS) -> DataFrame:
    """Expected trips for every pickup area and hour of the last ``days`` days of the complete window, beside the real ones.

    Only earlier trips are used: at most ``weeks`` whole weeks before the first
    forecast day. A cell's forecast is its mean on that weekday, drawn towards
    the area's mean in that hour of any day times how busy the hour of that
    weekday is in the whole city. ``trips`` is read twice, so it should be a
    written table.
    """
    end = complete_window(trips).select("window_end").scalar()
    first = F.date_sub(end, days - 1)
    area = F.coalesce("pickup_community_area", F.lit(OUTSIDE_CITY)).alias("area")
    counts = trips.where(clean() & F.col("trip_date").isNotNull()).groupBy("trip_date", F.col("trip_hour").alias("hour"), area).agg(F.count(F.lit(1)).alias("n"))
    earlier = counts.where(F.col("trip_date") < first)
    start = earlier.select(F.min("trip_date")).scalar()
    past_weeks = F.least(F.lit(weeks), F.greatest(F.lit(1), F.floor(F.datediff(first, start) / 7)))
    history = earlier.where(F.datediff(first, F.col("trip_date")) <= past_weeks * 7)

    cell, by_hour, city = [["area", "hour", "weekday"], ["area", "hour"], ["hour", "weekday"]]
    history = history.withColumn("weekday", F.weekday("trip_date")).groupBy(*cell).agg(F.sum("n").alias("n"))
    usual = history.groupBy(*by_hour).agg((F.sum("n") / 7).alias("usual"))
    busy = history.groupBy(*city).agg(F.sum("n").alias("busy"))
    busy = busy.join(busy.groupBy("hour").agg((F.sum("busy") / 7).alias("mean")), "hour").select(*city, (F.col("busy") / F.col("mean")).alias("busy"))

    # Cells are areas by hours by days, whatever the number of trips.
    cells = earlier.select("area").distinct().select("area", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    cells = cells.select("*", F.explode(F.sequence(first, end)).alias("trip_date")).withColumn("weekday", F.weekday("trip_date"))
    joined = cells.join(history, cell, "left").join(usual, by_hour, "left").join(busy, city, "left").join(counts.withColumnRenamed("n", "trips"), ["trip_date", "hour", "area"], "left")
    expected = F.coalesce("usual", F.lit(0.0)) * F.coalesce("busy", F.lit(0.0))
    forecast = (F.coalesce("n", F.lit(0)) + PRIOR_WEEKS * expected / past_weeks) / (past_weeks + PRIOR_WEEKS)
    return joined.select(
        "trip_date", F.col("hour").alias("trip_hour"), F.col("area").alias("pickup_community_area"), F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"), forecast.cast("double").alias("predicted_trips")
    )
