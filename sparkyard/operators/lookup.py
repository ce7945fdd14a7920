"""Attaching a label from a dimension table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_label(df: DataFrame, key: str, dim: DataFrame, dim_key: str, label: str) -> DataFrame:
    """``df`` with ``label`` from ``dim`` where ``key = dim_key``; NULL for a key the dimension lacks.

    Dimension keys must be unique.  Spark broadcasts a small dimension and
    shuffles a large one.
    """
    names = dim.select(F.col(dim_key).alias(key), F.col(label))
    return df.join(names, key, "left")
