"""Round trips through every source and sink: paged feed, JSON landing, CSV, JDBC."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pytest

from taximeter import jobs
from taximeter.schemas import MART_NAMES, RAW_TRIP_SCHEMA
from taximeter.sinks.exports import write_csv
from taximeter.sources import tables
from taximeter.sources.paged import PagedTripSource, time_slices
from tests.records import records
from tests.support import data_dir, diff, spark_rows


def feed_file(folder: str, n: int) -> str:
    # Made-up feed records; every start time is shared by two trips.
    path = os.path.join(folder, f"feed{n}.jsonl")
    with open(path, "w", encoding="utf-8") as handle:
        for i in range(n):
            start = f"2026-03-0{2 + i // 4}T10:{(i // 2) % 2 * 15:02d}:00.000"
            record = {"trip_id": f"id{i:03d}", "trip_start_timestamp": start, "fare": str(i)}
            if i % 3 == 0:
                record["pickup_centroid_location"] = {"type": "Point", "coordinates": [-87.6, 41.9]}
            handle.write(json.dumps(record) + "\n")
    return path


@pytest.mark.parametrize("rows", [0, 3, 4, 9])
@pytest.mark.parametrize("slices", [1, 3])
def test_paged_feed_returns_every_record_once(spark, scratch, rows, slices):
    spark.dataSource.register(PagedTripSource)
    df = (
        spark.read.format("paged_trips")
        .option("fetcher", "taximeter.sources.paged:file_pages")
        .option("path", feed_file(scratch, rows))
        .option("window_start", "2026-03-02T00:00:00")
        .option("window_end", "2026-03-05T23:59:59")
        .option("slices", str(slices))
        .option("page_size", "2")
        .option("run_id", "7")
        .load()
    )
    got = df.collect()
    assert sorted(r["trip_id"] for r in got) == [f"id{i:03d}" for i in range(rows)]
    assert {r["run_id"] for r in got} <= {7}
    assert len({(r["page"], r["pos"]) for r in got}) == rows
    located = [r for r in got if r["pickup_centroid_location"] is not None]
    assert all(r["pickup_centroid_location"]["coordinates"] == [-87.6, 41.9] for r in located)


def test_time_slices_cover_the_window_without_overlap():
    parts = time_slices("2026-03-02T00:00:00", "2026-04-30T23:59:59", 7)
    assert parts[0].start == "2026-03-02T00:00:00" and parts[-1].end == "2026-05-01T00:00:00"
    assert all(a.end == b.start for a, b in zip(parts, parts[1:]))


def test_landing_round_trip_is_exact(spark):
    folder = data_dir("odd")
    back = jobs.raw_landing(spark, folder)
    assert back.schema == RAW_TRIP_SCHEMA
    original = tables.trip_records(spark, folder)
    assert original.exceptAll(back).isEmpty() and back.exceptAll(original).isEmpty()


def test_csv_dialect(spark, scratch):
    # Made-up values that need quoting, plus NULL and empty text.
    df = spark.createDataFrame([(1, "", None), (2, 'x"y,z', " pad "), (3, "two\nlines", "a")], "k int, a string, b string")
    path = write_csv(df, scratch, "sample", ["k"])
    raw = open(path.replace("file:", ""), "rb").read().decode("utf-8")
    assert raw == 'k,a,b\r\n1,,\r\n2,"x""y,z", pad \r\n3,"two\nlines",a\r\n'


def test_exports_are_ordered_and_complete(spark):
    folder = data_dir("sf0.001")
    summary = {r["mart"]: r["rows_written"] for r in jobs.export_marts(spark, folder).collect()}
    assert set(summary) == set(MART_NAMES)
    assert summary["daily_kpis"] == jobs.daily_kpis(spark, folder).count()


def test_export_file_order(spark, scratch):
    from taximeter.plans import refresh

    root = f"{scratch}/marts"
    refresh.stage_and_refresh(spark, tables.trip_records(spark, data_dir("sf0.001")), root)
    refresh.export_marts(spark, f"{root}/marts", f"{scratch}/out")
    lines = open(f"{scratch}/out/zone_kpis.csv", encoding="utf-8").read().split("\r\n")
    header, body = lines[0].split(","), [ln.split(",") for ln in lines[1:] if ln]
    trips = [int(r[header.index("total_trips")]) for r in body]
    assert trips == sorted(trips, reverse=True)
    daily = open(f"{scratch}/out/daily_kpis.csv", encoding="utf-8").read().split("\r\n")[1:]
    dates = [ln.split(",")[0] for ln in daily if ln]
    assert dates == sorted(dates)


def test_jdbc_round_trip_keeps_types_and_values(spark):
    folder = data_dir("sf0.001")
    back = jobs.jdbc_export(spark, folder)
    want = jobs.daily_kpis(spark, folder)
    assert back.schema == want.schema
    assert not diff(spark_rows(back), spark_rows(want))


def test_run_all_rerun_changes_nothing(spark, scratch):
    from taximeter.plans import refresh

    folder = data_dir("sf0.001")
    args = (
        tables.trip_records(spark, folder),
        tables.stored_trips(spark, folder),
        tables.fetch_runs(spark, folder),
        f"{scratch}/all",
        jobs.REPORT_TIME,
    )
    first = refresh.run_all(spark, *args).first()
    second = refresh.run_all(spark, *args).first()
    assert first["facts_inserted"] > 0 and second["facts_inserted"] == 0
    for name in MART_NAMES:
        a = open(f"{scratch}/all/outputs/run0001/exports/{name}.csv", "rb").read()
        b = open(f"{scratch}/all/outputs/run0002/exports/{name}.csv", "rb").read()
        assert a == b, name
    r1 = open(f"{scratch}/all/outputs/run0001/quality/quality_report.json", "rb").read()
    r2 = open(f"{scratch}/all/outputs/run0002/quality/quality_report.json", "rb").read()
    assert r1 == r2
    report = json.loads(r1)
    assert report["summary"]["total_checks"] == 7
    assert report["total_records"] == first["rows_kept"]
