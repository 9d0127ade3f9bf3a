"""I/O for CSV exports, Parquet tables, small files and scratch storage."""
