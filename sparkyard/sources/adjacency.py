"""Adjacency-list text into an edge table.

Each line holds a vertex id and then the ids of its neighbours, separated by
runs of white space.  A vertex may be spread over several lines.  The edge
table keeps every listed entry, repeats and self-links included, and gives a
line without neighbours one row with a NULL ``dst`` so isolated vertices are
not lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A token that is a decimal integer.
INTEGER_TOKEN = r"^[+-]?[0-9]+$"
WHITE_SPACE_RUN = r"[ \t\n\x0B\f\r]+"


def adjacency_edges(lines: DataFrame, line_col: str = "line_no", text_col: str = "value") -> DataFrame:
    """``(line_no, src, dst)`` rows, one per neighbour entry of every valid line.

    A line is valid when its first token is a decimal integer; empty and junk
    lines give nothing.  Later tokens that are not integers are skipped.
    """
    tokens = F.filter(F.split(F.col(text_col), WHITE_SPACE_RUN), lambda t: t != F.lit(""))
    parsed = lines.select(
        F.col(line_col).cast("bigint").alias("line_no"),
        tokens.alias("tokens"),
    ).where(F.get(F.col("tokens"), 0).rlike(INTEGER_TOKEN))
    integers = F.filter(F.slice(F.col("tokens"), 2, 1 << 30), lambda t: t.rlike(INTEGER_TOKEN))
    # An integer too long for an id is skipped like any other token that is none.
    neighbours = F.filter(F.transform(integers, lambda t: t.try_cast("bigint")), lambda i: i.isNotNull())
    return parsed.select(
        "line_no",
        F.get(F.col("tokens"), 0).try_cast("bigint").alias("src"),
        F.explode_outer(neighbours).alias("dst"),
    ).where(F.col("src").isNotNull())
