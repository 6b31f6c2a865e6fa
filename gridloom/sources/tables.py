"""Read tables from a data folder, which holds one Parquet table per name in ``schemas.SCHEMAS``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloom.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference from the Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
