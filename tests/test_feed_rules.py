"""Feed diagnostics on hand-made records: runs, rejects and revisions."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal
from pathlib import Path

import pytest

from taximeter.operators import analysis
from tests.records import records


def runs_table(spark, *run_ids):
    started = dt.datetime(2026, 3, 20, 7, 0)
    rows = [(r, started + dt.timedelta(days=r)) for r in run_ids]
    return spark.createDataFrame(rows, "run_id bigint, started_at timestamp_ntz")


def recording(spark, *pages):
    """Made-up recorded pages of two records at most: run, slice, offset and body."""
    window = (dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 7, 23, 59, 59))
    schema = "slice_id bigint, run_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, page_offset bigint, page_limit int, body string"
    return spark.createDataFrame([(s, r, *window, o, 2, b if isinstance(b, str) else json.dumps(b)) for r, s, o, b in pages], schema)


def test_revenue_alerts_at_the_border(spark):
    days = [(1, "100.00"), (2, "80.00"), (3, "71.99"), (12, "1.00")]  # 80% of 100 is no alert; of 90, it is 72
    daily = spark.createDataFrame([(dt.date(2026, 3, d), Decimal(x)) for d, x in days], "trip_date date, total_revenue decimal(20,2)")
    [alert] = analysis.revenue_alerts(daily).collect()
    assert (alert["trip_date"].day, alert["moving_average"]) == (3, 90.0) and alert["change_pct"] < -20
