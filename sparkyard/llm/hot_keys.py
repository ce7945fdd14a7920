"""Joins of rows with their groups, where one group may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int, most: int = 1000) -> DataFrame:
    """Every row of ``rows`` with the one row of ``groups`` that has its ``key``.

    ``size`` is the column of ``groups`` with the number of rows of each group, and
    ``total`` is their sum.  Fewer than ``most`` groups can hold more than
    ``total / most`` rows each: these few are broadcast, so their rows stay where they
    are, and only rows of smaller groups are shuffled by ``key``.  Rows with a null key
    or without a group are left out.
    """
    large = F.col(size) > total / most
    few = groups.where(large)
    spread = rows.join(F.broadcast(few), key)
    others = rows.join(F.broadcast(few.select(key)), key, "left_anti").join(groups.where(~large), key)
    return spread.unionByName(others)
