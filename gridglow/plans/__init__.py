"""Named queries that run the library's operators and jobs on the tables in a data directory.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
data use a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent
DuckDB SQL, written for clarity rather than speed, as reference implementations for the tests.
"""
