"""Estimates and fits against exact answers computed another way."""

from __future__ import annotations

import math
import unicodedata

import numpy as np

from taximeter import jobs
from taximeter.operators.analysis import fold_name
from tests.support import data_dir


def test_taxi_estimates_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = {r["trip_date"]: r["active_taxis"] for r in jobs.daily_kpis(spark, folder).collect()}
    estimates = {r["trip_date"]: r["active_taxis_estimate"] for r in jobs.approx_active_taxis(spark, folder).collect()}
    assert set(estimates) == set(exact)
    for day, n in exact.items():
        assert abs(estimates[day] - n) <= 0.05 * n


def test_percentiles_are_fares_within_the_rank_bound(spark):
    folder = data_dir("odd")
    staged = jobs.staged(spark, folder).where("is_outlier = 0 AND fare IS NOT NULL AND trip_date IS NOT NULL")
    fares: dict = {}
    for r in staged.select("trip_date", "fare").collect():
        fares.setdefault(r["trip_date"], []).append(r["fare"])
    for row in jobs.fare_percentiles(spark, folder).collect():
        values = sorted(fares[row["trip_date"]])
        n = len(values)
        assert row["n_fares"] == n
        for q, got in ((0.5, row["fare_p50"]), (0.9, row["fare_p90"]), (0.99, row["fare_p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_regression_matches_least_squares(spark):
    folder = data_dir("sf0.01")
    rows = (
        jobs.staged(spark, folder)
        .where("is_outlier = 0 AND fare IS NOT NULL AND trip_miles IS NOT NULL AND trip_seconds IS NOT NULL")
        .select("fare", "trip_miles", "trip_seconds")
        .collect()
    )
    y = np.array([float(r[0]) for r in rows])
    x = np.array([[1.0, r[1], float(r[2])] for r in rows])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    sse = float(((y - x @ coef) ** 2).sum())
    sst = float(((y - y.mean()) ** 2).sum())
    fit = jobs.fare_regression(spark, folder).first()
    assert fit["n_rows"] == len(rows)
    assert np.allclose([fit["intercept"], fit["per_mile"], fit["per_second"]], coef, rtol=1e-6, atol=1e-9)
    assert math.isclose(fit["r2"], 1 - sse / sst, rel_tol=1e-6)


def test_regression_without_a_unique_fit_is_null(spark):
    from taximeter.operators.analysis import fare_regression

    # Made-up trips where seconds are a multiple of miles: no unique fit.
    rows = [(0, 10.0 + i, float(i), 60 * i) for i in range(1, 6)]
    df = spark.createDataFrame(rows, "is_outlier int, fare double, trip_miles double, trip_seconds int")
    fit = fare_regression(df.withColumn("fare", df.fare.cast("decimal(10,2)"))).first()
    assert fit["intercept"] is None and fit["r2"] is None and fit["n_rows"] == 5


def test_name_folding():
    assert fold_name("  Étoile Taxi Coopérative ") == "etoile taxi cooperative"
    assert fold_name("ZÜRICH street cab") == "zurich street cab"
    assert fold_name("ﬁne cabs") == "fine cabs"  # compatibility decomposition splits the ligature
    assert unicodedata.combining(fold_name("é")[-1]) == 0


def test_company_variants_group_all_spellings(spark):
    folder = data_dir("odd")
    names = [r[0] for r in jobs.staged(spark, folder).select("company").collect() if r[0] is not None]
    groups: dict = {}
    for name in names:
        groups.setdefault(fold_name(name), []).append(name)
    want = {k: (sorted(set(v)), len(v)) for k, v in groups.items() if len(set(v)) >= 2}
    got = {r["folded_name"]: (r["spellings"], r["trips"]) for r in jobs.company_variants(spark, folder).collect()}
    assert got == want
