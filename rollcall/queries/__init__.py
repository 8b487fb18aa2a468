"""Predefined queries, each a function ``(spark, data_dir) -> DataFrame``.

``data_dir`` contains the input tables and is read-only. A query that writes creates a new
warehouse in the scratch folder and returns the result read back from it. To persist tables
between runs, call the jobs with your own warehouse.

Each query module has a companion ``_sql`` module that defines its expected results in DuckDB SQL.
"""
