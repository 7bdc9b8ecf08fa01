"""DuckDB SQL that states what some jobs return, used to test the Spark plans.

Each ``<name>.sql`` file is written against common views: ``parsed`` (every
landed record typed, in ``parsed_records.sql``), ``typed`` (the first record
of each trip, in ``staged_trips.sql``), ``staged`` (with
derived columns, in ``staged_derived.sql``), ``latest`` (the same for the last
record of each trip), ``stored_facts`` (the stored trips in fact layout),
``facts`` (the fact table after one load), the five marts under their own names,
and the landed tables. ``statement(name)`` returns one self-contained
statement that DuckDB can run over the landed tables alone.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
COMMON = ("parsed_records", "staged_trips", "latest_trips", "staged_derived", "stored_facts", "facts")
MARTS = ("daily_kpis", "hourly_kpis", "zone_kpis", "zone_coords", "payment_kpis")


def text(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem not in COMMON)


def derived(name: str) -> str:
    """The derived columns over the typed trips of a statement other than ``staged_trips``."""
    return text("staged_derived").replace("FROM typed", f"FROM (\n{text(name)}\n) AS typed")


def views() -> str:
    views = [
        f"parsed AS (\n{text('parsed_records')}\n)",
        f"typed AS (\n{text('staged_trips')}\n)",
        f"staged AS (\n{text('staged_derived')}\n)",
        f"latest AS (\n{derived('latest_trips')}\n)",
        f"stored_facts AS (\nSELECT * EXCLUDE (pickup_census_tract, dropoff_census_tract) FROM ({derived('stored_facts')})\n)",
        f"facts AS (\n{text('facts')}\n)",
    ]
    views += [f"{m} AS (\n{text(m)}\n)" for m in MARTS]
    return ",\n".join(views)


def statement(name: str) -> str:
    """The named query as one DuckDB statement over the landed tables."""
    return f"WITH {views()}\nSELECT * FROM (\n{text(name)}\n) AS result"
