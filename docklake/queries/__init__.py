"""Predefined queries that each run a model or job end to end on a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a new
warehouse under ``spark.checkpoint.dir``. Most have a reference implementation in plain DuckDB SQL,
written for clarity rather than scale, that the tests compare results against.
"""
