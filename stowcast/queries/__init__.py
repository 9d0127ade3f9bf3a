"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A data directory contains ``<name>.parquet`` for the tables in :data:`stowcast.schema.TABLE_SCHEMAS`.
Queries treat it as read-only; any output is written to a new directory in shared scratch space.
The ``*_sql`` modules provide the equivalent DuckDB SQL, which the tests use as a reference.
"""
