"""Predefined reports and jobs over a data directory, each a function of ``(spark, data_dir)``.

The directory contains the Parquet tables defined in ``sources.schemas.TABLE_SCHEMAS``. Queries that
write output also accept an ``out_dir``. It defaults to a scratch directory that is removed when the
application exits.

Each module has a matching ``*_sql`` module with reference implementations in plain DuckDB SQL,
which are not designed to scale. The tests compare the Spark and DuckDB results.
"""
