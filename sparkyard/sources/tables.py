"""Parquet tables of a data folder, read by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Parquet keeps column pruning and predicate pushdown, so jobs read only the
    columns and row groups they use.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
