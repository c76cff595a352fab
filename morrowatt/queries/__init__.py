"""Predefined reports and job dry runs over a snapshot: a read-only directory with one ``<table>.parquet`` per table.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write use a sandbox warehouse in the
session's shared directory. Each module has a matching ``*_sql.py`` with equivalent DuckDB SQL, which the tests use as
a reference implementation.
"""
