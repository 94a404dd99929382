"""End-to-end jobs. Each takes ``(spark, data_dir)`` plus keyword options and returns its result.

``data_dir`` is a directory with one ``NAME.parquet`` per table, or the root of a warehouse. Jobs that
write take a ``warehouse`` directory, which defaults to a new one under ``spark.checkpoint.dir``.
On their first run, they copy the tables they modify from ``data_dir``.
"""
