"""taximeter: trip analytics on Spark.

Landed taxi-trip records are typed, deduplicated and flagged (``operators.staging``),
loaded idempotently into a fact table (``plans.loading``), summarised into five
keyed marts (``operators.marts``), checked (``operators.quality``) and turned into
business metrics and dashboard tables (``operators.metrics``,
``operators.dashboards``), with Parquet, CSV, JSON and JDBC outputs.
"""

__version__ = "0.1.0"
