"""Mart, metric and check rules on hand-made records, plus mart invariants."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from taximeter import jobs
from taximeter.operators import marts, metrics
from taximeter.operators.staging import stage_trips
from taximeter.plans.refresh import quality_bounds
from tests.records import records
from tests.support import data_dir


def test_null_keys_leave_keyed_marts_but_count_in_daily(spark):
    staged = stage_trips(
        records(
            spark,
            {"trip_id": "a", "company": None},
            {"trip_id": "b", "payment_type": None},
            {"trip_id": "c", "pickup_community_area": None, "pickup_centroid_latitude": None,
             "pickup_centroid_longitude": None},
        )
    )
    daily = marts.daily_kpis(staged).first()
    assert daily["total_trips"] == 3
    payments = marts.payment_kpis(staged).collect()
    assert sum(r["total_trips"] for r in payments) == 1
    zones = {(r[0], r[1]) for r in marts.zone_kpis(staged).collect()}
    assert (-1, 32) in zones
    areas = {r["community_area"] for r in marts.zone_coords(staged).collect()}
    assert -1 not in areas and None not in areas


def test_outlier_only_date_has_no_daily_row_but_counts_in_coords(spark):
    staged = stage_trips(
        records(
            spark,
            {"trip_id": "a"},
            {"trip_id": "b", "trip_start_timestamp": "2026-03-05T10:00:00", "trip_end_timestamp": "2026-03-05T11:00:00",
             "fare": "-3", "pickup_community_area": "77", "pickup_centroid_latitude": "42.0"},
        )
    )
    dates = [r["trip_date"] for r in marts.daily_kpis(staged).collect()]
    assert dates == [dt.date(2026, 3, 4)]
    assert dt.date(2026, 3, 5) in [r["trip_date"] for r in marts.daily_outliers(staged).collect()]
    assert 77 in {r["community_area"] for r in marts.zone_coords(staged).collect()}


def test_all_null_fares_sum_to_zero_and_trips_still_count(spark):
    staged = stage_trips(records(spark, {"trip_id": "a", "fare": None}, {"trip_id": "b", "fare": "x"}))
    row = marts.daily_kpis(staged).first()
    assert row["total_fare"] == Decimal("0.00")
    assert row["total_trips"] == 2


def test_distinct_and_mean_metrics_come_from_trips(spark):
    staged = stage_trips(
        records(
            spark,
            {"trip_id": "a", "fare": "10.00"},
            {"trip_id": "b", "fare": None, "trip_start_timestamp": "2026-03-05T10:00:00",
             "trip_end_timestamp": "2026-03-05T10:10:00"},
        )
    )
    assert metrics.active_taxis(staged).first()[0] == 1
    assert metrics.avg_fare(staged).first()[0] == 10.0
    assert sum(r["active_taxis"] for r in marts.daily_kpis(staged).collect()) == 2


def test_company_spellings_stay_separate(spark):
    staged = stage_trips(records(spark, {"trip_id": "a", "company": "Fleet 1"}, {"trip_id": "b", "company": "fleet 1"}))
    assert len(marts.payment_kpis(staged).collect()) == 2


def test_daily_and_hourly_agree_on_every_date(spark):
    rows = jobs.mart_reconciliation(spark, data_dir("odd")).collect()
    assert rows and all(r["agrees"] for r in rows)


def test_repartitioning_changes_nothing(spark):
    from taximeter.sources import tables

    recs = tables.trip_records(spark, data_dir("sf0.001"))
    one = marts.daily_kpis(stage_trips(recs.repartition(1))).collect()
    many = marts.daily_kpis(stage_trips(recs.repartition(13, "pos"))).collect()
    assert sorted(one) == sorted(many)


def test_transforms_stay_in_the_jvm(spark):
    folder = data_dir("sf0.001")
    for name in ("daily_kpis", "hourly_kpis", "zone_map", "scorecard", "revised_trips", "reject_invalid_records",
                 "run_delivery_profile", "fare_regression", "taxi_daily_activity", "residual_top10"):
        plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan, name


def test_company_spellings_merge_on_request(spark):
    staged = stage_trips(
        records(
            spark,
            {"trip_id": "a", "company": "Étoile Taxi"},
            {"trip_id": "b", "company": "etoile taxi"},
            {"trip_id": "c", "company": " Etoile Taxi "},
            {"trip_id": "d", "company": "Other"},
        )
    )
    rows = marts.payment_kpis(staged, merge_spellings=True).collect()
    assert sorted((r["company"], r["total_trips"]) for r in rows) == [(" Etoile Taxi ", 3), ("Other", 1)]
    assert marts.payment_kpis(staged, merge_spellings=True).schema == marts.payment_kpis(staged).schema


def test_extreme_numbers_are_summed_and_averaged(spark):
    rows = [(-1e30, 1e30), (2.5, 41.5), (None, None)]
    df = spark.createDataFrame(rows, "miles double, latitude double")
    row = df.agg(marts.double_total("miles"), marts.double_mean("latitude")).first()
    assert row[0] == -1e30 and row[1] == 5e29
    row = df.where("miles = 2.5").agg(marts.double_total("miles"), marts.double_mean("latitude")).first()
    assert tuple(row) == (2.5, 41.5)
    assert tuple(df.where("miles is null").agg(marts.double_total("miles"), marts.double_mean("latitude")).first()) == (0.0, None)
