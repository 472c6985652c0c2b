"""Predefined queries over a directory of Parquet tables; each takes ``(spark, data_dir)``.

Some also write files, such as quarantined records or a model. These accept an ``output`` directory
and default to scratch space that is cleaned up when the application exits.

Queries that can be expressed in plain SQL have a matching ``*_SQL`` constant in DuckDB's dialect.
These reference queries are deliberately naive, and the tests validate the Spark results against them.
"""
