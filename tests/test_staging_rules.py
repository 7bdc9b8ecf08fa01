"""Staging rules on hand-made records: parsing, derivation, outliers, dedup."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from taximeter.operators.staging import stage_trips
from taximeter.schemas import STAGING_COLUMNS
from tests.records import records


def staged_by_id(spark, *rows):
    return {r["trip_id"]: r for r in stage_trips(records(spark, *rows)).collect()}


def test_junk_numbers_are_null_and_flag_nothing(spark):
    junk = ["", "x", "NaN", "inf", "1d", "-", "3.2.1", "$5"]
    rows = [{"trip_id": f"j{i}", "trip_miles": v} for i, v in enumerate(junk)]
    rows += [{"trip_id": "spaces", "trip_miles": " 7 "}, {"trip_id": "exp", "trip_miles": "1e2"}]
    got = staged_by_id(spark, *rows)
    for i in range(len(junk)):
        assert got[f"j{i}"]["trip_miles"] is None
        assert got[f"j{i}"]["is_outlier"] == 0
    assert got["spaces"]["trip_miles"] == 7.0
    assert got["exp"]["trip_miles"] == 100.0
    assert got["exp"]["is_outlier"] == 0  # exactly 100 miles is not an outlier


def test_whole_numbers_accept_point_zero_only(spark):
    got = staged_by_id(
        spark,
        {"trip_id": "a", "trip_seconds": "12"},
        {"trip_id": "b", "trip_seconds": "12.0"},
        {"trip_id": "c", "trip_seconds": "12.5"},
        {"trip_id": "d", "pickup_community_area": "8.0"},
    )
    assert got["a"]["trip_seconds"] == 12
    assert got["b"]["trip_seconds"] == 12
    assert got["c"]["trip_seconds"] is None
    assert got["d"]["pickup_community_area"] == 8


def test_money_is_exact_decimal(spark):
    got = staged_by_id(
        spark,
        {"trip_id": "a", "fare": "13.5"},
        {"trip_id": "b", "fare": "$12.25"},
        {"trip_id": "c", "fare": "-4"},
    )
    assert got["a"]["fare"] == Decimal("13.50")
    assert got["b"]["fare"] is None
    assert got["c"]["fare"] == Decimal("-4.00")
    assert got["c"]["is_outlier"] == 1


def test_times_accept_iso_forms_under_any_session_zone(spark):
    rows = [
        {"trip_id": "t", "trip_start_timestamp": "2025-12-03T00:15:00.000"},
        {"trip_id": "s", "trip_start_timestamp": "2025-12-03 00:15:00"},
        {"trip_id": "n", "trip_start_timestamp": "2025-12-03T00:15:00"},
        {"trip_id": "x", "trip_start_timestamp": "not recorded"},
        {"trip_id": "e", "trip_start_timestamp": ""},
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = staged_by_id(spark, *rows)
            for key in "tsn":
                assert got[key]["trip_start_timestamp"] == dt.datetime(2025, 12, 3, 0, 15)
                assert got[key]["trip_hour"] == 0
                assert got[key]["trip_weekday"] == 2  # a Wednesday, Monday being 0
                assert got[key]["trip_date"] == dt.date(2025, 12, 3)
            for key in "xe":
                assert got[key]["trip_start_timestamp"] is None
                assert got[key]["trip_date"] is None
                assert got[key]["trip_hour"] is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_ratios_round_half_up_and_guard_zero(spark):
    got = staged_by_id(
        spark,
        {"trip_id": "a", "tips": "1.00", "fare": "32.00"},
        {"trip_id": "b", "fare": "0"},
        {"trip_id": "c", "trip_miles": "0"},
    )
    assert got["a"]["tip_rate"] == 0.0313
    assert got["b"]["tip_rate"] is None
    assert got["c"]["revenue_per_mile"] is None


def test_outlier_rules_are_strict_and_null_safe(spark):
    got = staged_by_id(
        spark,
        {"trip_id": "edge", "trip_seconds": "10800", "trip_miles": "100"},
        {"trip_id": "one", "trip_seconds": None, "trip_miles": "101"},
        {"trip_id": "none", "trip_seconds": None, "trip_miles": None, "fare": None,
         "trip_end_timestamp": None},
        {"trip_id": "two", "trip_seconds": "10801", "fare": "-1"},
        {"trip_id": "time", "trip_end_timestamp": "2026-03-04T17:30:00.000"},
    )
    assert got["edge"]["is_outlier"] == 0
    assert got["one"]["is_outlier"] == 1
    assert got["none"]["is_outlier"] == 0
    assert got["two"]["is_outlier"] == 1
    assert got["time"]["is_outlier"] == 1


def test_first_record_in_feed_order_wins(spark):
    rows = [
        {"trip_id": "late", "page": 10, "fare": "10"},
        {"trip_id": "late", "page": 2, "fare": "20"},
        {"trip_id": "same", "page": 3, "pos": 7, "fare": "30"},
        {"trip_id": "same", "page": 3, "pos": 5, "fare": "40"},
        {"trip_id": "rerun", "run_id": 2, "page": 1, "fare": "50"},
        {"trip_id": "rerun", "run_id": 1, "page": 9, "fare": "60"},
        {"trip_id": None, "page": 4, "fare": "70"},
        {"trip_id": None, "page": 5, "fare": "80"},
    ]
    df = records(spark, *rows)
    staged = stage_trips(df).collect()
    by_id = {r["trip_id"]: r for r in staged}
    assert len(staged) == 4
    assert by_id["late"]["fare"] == Decimal("20.00")
    assert by_id["same"]["fare"] == Decimal("40.00")
    assert by_id["rerun"]["fare"] == Decimal("60.00")
    assert by_id[None]["fare"] == Decimal("70.00")


def test_staging_columns_and_pass_through(spark):
    df = stage_trips(records(spark, {"pickup_census_tract": "17031081500"}))
    assert df.columns == STAGING_COLUMNS
    assert df.first()["pickup_census_tract"] == "17031081500"


def test_dedup_keeps_a_partial_limit_before_the_shuffle(spark):
    plan = stage_trips(records(spark, {}))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
