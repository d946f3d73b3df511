"""End-to-end queries that each read a directory of input tables and return one result.

Every query takes ``(spark, sf_dir)``, where ``sf_dir`` contains the Parquet tables described in the
README. Any data a query writes goes to a new directory under ``spark.checkpoint.dir``.

Queries that can be expressed in SQL are followed by a ``*_SQL`` constant. It is written for DuckDB
over views named after the input tables, and the tests use it as the reference implementation.
"""
