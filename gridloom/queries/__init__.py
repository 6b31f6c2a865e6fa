"""Predefined jobs over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A data folder contains the Parquet tables defined in ``gridloom.schemas.SCHEMAS``. It is read-only:
jobs write any output under ``spark.checkpoint.dir``. If a job's result can be expressed in SQL,
``sql/`` contains an equivalent query with the same name.
"""
