"""Fleet analyses, trip history and the data dictionary on made-up records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from taximeter.operators import dictionary, fleet
from taximeter.operators.staging import stage_trips
from taximeter.plans.loading import fact_rows
from tests.records import records

DAY = dt.date(2026, 3, 4)


def trip(number: int, start: str, end: str, **fields) -> dict:
    day = fields.pop("day", DAY)
    return {"trip_id": f"t{number}", "trip_start_timestamp": f"{day}T{start}:00", "trip_end_timestamp": f"{day}T{end}:00", **fields}


def test_empty_moves_join_neighbouring_trips_of_a_day(spark):
    trips = records(
        spark,
        trip(1, "10:00", "10:15", dropoff_community_area="5"),
        trip(2, "10:45", "11:00", pickup_community_area="6", dropoff_community_area=None),
        trip(3, "11:00", "11:30", pickup_community_area="6"),
        trip(4, "11:15", "11:45"),  # begins before the last one ends
        trip(5, "09:00", "09:15", day=dt.date(2026, 3, 5)),
        trip(6, "12:00", "12:15", taxi_id=None),
        trip(7, "12:00", "12:15", fare="-1"),
    )
    got = {tuple(r)[:2]: tuple(r)[2:] for r in fleet.empty_moves(stage_trips(trips)).collect()}
    assert got == {(5, 6): (1, 30.0), (-1, 6): (1, 0.0)}


def test_taxis_are_idle_in_hours_that_no_trip_reaches(spark):
    trips = records(
        spark,
        trip(1, "08:45", "09:30", trip_seconds="2700"),  # into the next hour
        trip(2, "12:00", "12:15", trip_seconds=None),
        trip(3, "10:00", "11:00", trip_seconds="3600", taxi_id="other"),  # ends as the next hour begins
        trip(4, "23:45", "23:59", trip_seconds="4000", taxi_id="late"),
        trip(5, "00:30", "00:45", taxi_id="late", day=dt.date(2026, 3, 5)),
        trip(6, "03:00", "03:15", taxi_id="late", day=dt.date(2026, 3, 5)),
    )
    got = {(r["trip_date"].day, r["trip_hour"]): (r["taxis_on_duty"], r["idle_taxis"]) for r in fleet.idle_taxis(stage_trips(trips)).collect()}
    assert got == {
        **{(4, 8): (1, 0), (4, 9): (1, 0), (4, 10): (2, 1), (4, 11): (1, 1), (4, 12): (1, 0), (4, 23): (1, 0)},
        **{(5, 0): (1, 0), (5, 1): (1, 1), (5, 2): (1, 1), (5, 3): (1, 0)},
    }


def test_a_steady_demand_is_forecast_as_it_is(spark):
    days = spark.range(35).select(F.date_add(F.lit(DAY), F.col("id").cast("int")).alias("trip_date"))
    rows = days.select("*", F.explode(F.sequence(F.lit(1), F.lit(4))).alias("i")).select(
        "trip_date", F.lit(9).alias("trip_hour"), F.when(F.col("i") > 1, 8).alias("pickup_community_area"), F.lit(0).alias("is_outlier")
    )
    got = fleet.demand_forecast(rows).collect()
    assert len(got) == 7 * 24 * 2 and min(r["trip_date"] for r in got) == DAY + dt.timedelta(28)
    cells = {(r["pickup_community_area"], r["trip_hour"]): (r["trips"], round(r["predicted_trips"], 9)) for r in got}
    assert cells[8, 9] == (3, 3) and cells[-1, 9] == (1, 1) and cells[8, 10] == (0, 0)
    assert fleet.demand_forecast(rows.limit(0)).count() == 0


def test_the_dictionary_counts_and_measures_every_column(spark):
    recs = records(spark, {"trip_id": "a", "company": "Été ", "trip_miles": "-0"}, {"trip_id": "b", "company": None, "trip_miles": "0", "fare": "-3"}, {"trip_id": "c", "company": ""})
    facts = fact_rows(stage_trips(recs))
    got = {r["column_name"]: tuple(r)[1:3] + tuple(r)[4:] for r in dictionary.data_dictionary(facts).collect()}
    assert list(got) != [] and set(got) == set(facts.columns) == set(dictionary.MEANINGS)
    assert got["company"] == (15, "string", 1, 2, None, None, None, None, 0, 4)
    assert got["trip_miles"] == (6, "double", 0, 2, 0.0, 3.5, None, None, None, None)
    assert got["fare"] == (9, "decimal(10,2)", 0, 2, -3.0, 12.25, None, None, None, None)
    assert got["trip_date"][4:8] == (None, None, dt.datetime(2026, 3, 4), dt.datetime(2026, 3, 4))
    assert {r["distinct_values"] for r in dictionary.data_dictionary(facts.limit(0)).collect()} == {0}
