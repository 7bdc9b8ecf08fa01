"""Writers: keyed Parquet tables, CSV exports, the JSON quality report, JDBC."""
