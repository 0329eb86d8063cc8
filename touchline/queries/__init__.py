"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, used as a reference in tests.
Queries that write output use a new directory under ``spark.checkpoint.dir``; to set the output path,
call the jobs in :mod:`touchline.plans` and :mod:`touchline.streaming` directly.
"""
