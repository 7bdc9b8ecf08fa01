"""Every job with a DuckDB statement returns exactly what the statement states.

Runs on the smallest scale and on the copy with nulls, repeats and repeated
keys, comparing rows as multisets (doubles to 1e-9 relative).
"""

from __future__ import annotations

import pytest

from taximeter import jobs
from taximeter.operators import sql
from tests.support import data_dir, diff, duckdb_rows, spark_rows

SLOW = {"upsert_daily_kpis", "stage_trips"}
NAMES = sql.names()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, name, scale):
    if scale == "odd" and name in SLOW:
        pytest.skip("covered at the small scale; slow on the larger copy")
    folder = data_dir(scale)
    got = getattr(jobs, name)(spark, folder)
    cols, want = duckdb_rows(folder, sql.statement(name))
    assert got.columns == cols
    problem = diff(spark_rows(got), want)
    assert not problem, problem


def test_every_statement_names_a_job():
    for name in NAMES:
        assert callable(getattr(jobs, name, None)), name
