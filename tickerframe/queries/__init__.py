"""Predefined queries with default settings.

Each query takes ``(spark, data_dir)`` and returns a DataFrame, where ``data_dir`` contains the input
tables in :data:`tickerframe.schemas.TABLE_SCHEMAS`. Queries that write data use a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB SQL as a reference for the tests.
"""
