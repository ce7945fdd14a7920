"""Keyed, reproducible random numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_uniform(key: Column, seed: int) -> Column:
    """A number in [0, 1) that depends only on ``seed`` and ``key``.

    It is the first eight hex digits of ``md5('<seed>:<key>')`` read as an
    integer and divided by 2^32, so a split made with it does not depend on
    partitioning or row order, and can be recomputed in any engine.
    """
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(float(2**32))
