"""Entry points that run each job against a directory of Parquet extracts.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables use their
own scratch warehouse, so the extracts are never modified. Each module has a companion ``*_sql``
module with equivalent DuckDB SQL queries, which the tests use as the reference implementation.
"""
