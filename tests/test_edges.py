"""Empty and tiny inputs, and the HTTP page request, on hand-made data."""

from __future__ import annotations

import datetime as dt
import io
import json
import urllib.parse

import pytest

from taximeter.operators import analysis, dashboards, marts
from taximeter.operators.staging import load_counts, stage_trips
from taximeter.plans.staging import write_staging
from taximeter.sources import paged
from tests.records import records


def test_staging_refuses_empty_input(spark, scratch):
    with pytest.raises(ValueError):
        write_staging(records(spark, {}).limit(0), f"{scratch}/staging")


def test_load_counts_of_nothing_are_zeros(spark):
    empty = records(spark, {}).limit(0)
    assert tuple(load_counts(empty, stage_trips(empty)).first()) == (0, 0, 0, 0)


def test_complete_window_without_dates(spark):
    row = analysis.complete_window(stage_trips(records(spark, {}).limit(0))).first()
    assert (row["window_start"], row["window_end"], row["trips"], row["latest_dropped"]) == (None, None, 0, False)


def test_complete_window_drops_a_thin_last_day(spark):
    rows = []
    for day in range(1, 5):
        count = 1 if day == 4 else 4
        for i in range(count):
            start = f"2026-03-0{day}T10:{i:02d}:00"
            rows.append({"trip_id": f"d{day}t{i}", "trip_start_timestamp": start, "trip_end_timestamp": start})
    row = analysis.complete_window(stage_trips(records(spark, *rows))).first()
    assert row["latest_dropped"] is True
    assert row["window_end"] == dt.date(2026, 3, 3)
    assert row["window_start"] == dt.date(2026, 1, 3)
    assert row["trips"] == 12


def test_correlation_needs_two_days(spark):
    daily = marts.daily_kpis(stage_trips(records(spark, {})))
    rows = dashboards.revenue_drivers(daily).collect()
    assert len(rows) == 4 and all(r["correlation"] is None and r["n_days"] == 1 for r in rows)


def test_http_page_request(monkeypatch):
    seen = {}

    def fake_urlopen(request, timeout):
        seen["url"], seen["timeout"] = request.full_url, timeout
        seen["token"] = request.get_header("X-app-token")
        return io.BytesIO(json.dumps([{"trip_id": "a"}]).encode())

    monkeypatch.setattr(paged.urllib.request, "urlopen", fake_urlopen)
    # Made-up endpoint and token for the test.
    options = {"url": "https://feed.example/trips.json", "app_token": "token-for-tests"}
    got = paged.http_pages(options, "2026-03-02T00:00:00", "2026-03-03T00:00:00", 100, 50)
    assert got == [{"trip_id": "a"}]
    query = urllib.parse.parse_qs(urllib.parse.urlparse(seen["url"]).query)
    assert query["$order"] == ["trip_start_timestamp, trip_id"]
    assert query["$limit"] == ["50"] and query["$offset"] == ["100"]
    assert ">= '2026-03-02T00:00:00'" in query["$where"][0] and "< '2026-03-03T00:00:00'" in query["$where"][0]
    assert seen["timeout"] == 60 and seen["token"] == "token-for-tests"
