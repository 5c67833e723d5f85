"""Predefined queries over a directory of study tables.

Every query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write files also
take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql``
modules implement the same queries in DuckDB SQL, and the tests compare the results.
"""
