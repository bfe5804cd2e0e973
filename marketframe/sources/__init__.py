"""File I/O: declared schemas, keyed Parquet tables, CSV exports and scratch storage."""
