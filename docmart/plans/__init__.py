"""Whole jobs over a folder of tables (``<dir>/<table>.parquet``).

Each job function takes ``(spark, tables_dir)`` and returns a DataFrame.
Jobs that write keep their files under ``spark.checkpoint.dir``.
"""
