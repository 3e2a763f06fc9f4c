"""Batch jobs.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write files also take
``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``. The ``*_sql`` modules
contain equivalent DuckDB reference queries, which the tests compare against the job results.
"""
