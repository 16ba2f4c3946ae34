"""Predefined queries, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` contains the staged ``bulk_*`` sources, the ``raw_*`` working tables, or both; queries
that analyze the working tables also accept a loaded store. Queries that write output use a new
directory under ``spark.checkpoint.dir``.

A ``*_SQL`` constant next to a query is its reference implementation in plain DuckDB SQL, not
optimized for scale. It documents the query, and the tests compare the two results.
"""
