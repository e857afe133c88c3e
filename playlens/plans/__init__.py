"""Predefined pipelines over a data directory. Each is a function of ``(spark, data_dir)`` that returns its result.

Pipelines that write output also take ``work_dir``. Reusing it resumes the previous run; omitting it starts a new
run under ``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB queries for testing.
"""
