"""A paged trip feed as a parallel Spark source (Python data source API).

The remote feed answers "records whose start lies in [a, b), ordered, from
offset o, at most n of them". A serial downloader walks one long offset chain;
here the requested window is cut into time slices, one input partition each,
and every executor pages through its own slice. Ordering by start time *and*
trip id makes offset paging stable, so tied start times are neither skipped
nor repeated, and half-open slices never share a record.

``fetcher`` names the function that fetches one page, as ``module:function``
with signature ``(options, slice_start, slice_end, offset, limit) -> list[dict]``.
The default speaks the feed's HTTP query interface; ``file_pages`` replays a
recorded JSON Lines feed, for offline reruns and tests.

Usage::

    spark.dataSource.register(PagedTripSource)
    spark.read.format("paged_trips").option("url", ...).option("window_start", ...)
         .option("window_end", ...).option("slices", "60").option("run_id", "7").load()
"""

from __future__ import annotations

import importlib
import json
import urllib.parse
import urllib.request
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from taximeter.schemas import RAW_TRIP_SCHEMA

PAGE_SIZE = 50_000
TIMEOUT_SECONDS = 60
# Pages of one slice are numbered from slice * PAGES_PER_SLICE, keeping page ids unique.
PAGES_PER_SLICE = 1_000_000
TIME_FORMAT = "%Y-%m-%dT%H:%M:%S"
SOURCE_FIELDS = [f.name for f in RAW_TRIP_SCHEMA.fields if f.name not in ("run_id", "page", "pos", "fetched_at")]


@dataclass(frozen=True)
class TimeSlice(InputPartition):
    index: int
    start: str
    end: str


def time_slices(window_start: str, window_end: str, count: int) -> list[TimeSlice]:
    """Cut [start, end] (end inclusive, to the second) into ``count`` half-open slices."""
    lo = datetime.fromisoformat(window_start)
    hi = datetime.fromisoformat(window_end) + timedelta(seconds=1)
    step = (hi - lo) / max(count, 1)
    bounds = [lo + step * i for i in range(count)] + [hi]
    return [
        TimeSlice(i, bounds[i].strftime(TIME_FORMAT), bounds[i + 1].strftime(TIME_FORMAT))
        for i in range(count)
        if bounds[i] < bounds[i + 1]
    ]


def http_pages(options: dict, slice_start: str, slice_end: str, offset: int, limit: int) -> list[dict]:
    """One page from the feed's HTTP query interface; HTTP errors raise."""
    query = {
        "$where": f"trip_start_timestamp >= '{slice_start}' AND trip_start_timestamp < '{slice_end}'",
        "$order": "trip_start_timestamp, trip_id",
        "$limit": str(limit),
        "$offset": str(offset),
    }
    url = f"{options['url']}?{urllib.parse.urlencode(query)}"
    request = urllib.request.Request(url, headers={"Accept": "application/json"})
    token = options.get("app_token")
    if token:
        request.add_header("X-App-Token", token)
    with urllib.request.urlopen(request, timeout=int(options.get("timeout", TIMEOUT_SECONDS))) as response:
        return json.loads(response.read().decode("utf-8"))


def _start_key(record: dict) -> str:
    text = record.get("trip_start_timestamp") or ""
    return text.replace(" ", "T")[:19]


def file_pages(options: dict, slice_start: str, slice_end: str, offset: int, limit: int) -> list[dict]:
    """One page of a recorded feed: a JSON Lines file of records, served like the remote."""
    with open(options["path"], encoding="utf-8") as handle:
        rows = [json.loads(line) for line in handle if line.strip()]
    inside = [r for r in rows if slice_start <= _start_key(r) < slice_end]
    inside.sort(key=lambda r: (_start_key(r), r.get("trip_id") or ""))
    return inside[offset : offset + limit]


def resolve(name: str):
    module, _, func = name.partition(":")
    return getattr(importlib.import_module(module), func)


def _text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value) if isinstance(value, (dict, list)) else str(value)


def _point(value):
    if not isinstance(value, dict):
        return None
    coords = value.get("coordinates")
    return (value.get("type"), [float(c) for c in coords] if coords is not None else None)


class PagedTripReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)

    def partitions(self) -> list[TimeSlice]:
        return time_slices(
            self.options["window_start"], self.options["window_end"], int(self.options.get("slices", "1"))
        )

    def read(self, partition: TimeSlice):
        fetch = resolve(self.options.get("fetcher", "taximeter.sources.paged:http_pages"))
        limit = int(self.options.get("page_size", PAGE_SIZE))
        run_id = int(self.options.get("run_id", "0"))
        offset, page = 0, partition.index * PAGES_PER_SLICE
        while True:
            rows = fetch(self.options, partition.start, partition.end, offset, limit)
            fetched_at = datetime.now().replace(microsecond=0)
            page += 1
            if page > (partition.index + 1) * PAGES_PER_SLICE:
                raise ValueError(f"a time slice has more than {PAGES_PER_SLICE} pages; ask for more slices")
            for pos, record in enumerate(rows):
                values = []
                for name in SOURCE_FIELDS:
                    raw = record.get(name)
                    values.append(_point(raw) if name.endswith("_location") else _text(raw))
                yield (*values, run_id, page, pos, fetched_at)
            if len(rows) < limit:
                return
            offset += limit


class PagedTripSource(DataSource):
    """``spark.read.format("paged_trips")``: the feed, read in parallel time slices."""

    @classmethod
    def name(cls) -> str:
        return "paged_trips"

    def schema(self):
        return RAW_TRIP_SCHEMA

    def reader(self, schema) -> PagedTripReader:
        return PagedTripReader(self.options)
