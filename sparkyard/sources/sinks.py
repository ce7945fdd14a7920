"""Writers for delimited output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as headerless delimited text, one line per row.

    The write fails if ``path`` exists, leaving it untouched.  Doubles are
    written in their shortest round-trip form, so the text reads back to the
    same values.  A sorted ``df`` keeps its order across the part files.
    """
    df.write.mode("errorifexists").option("sep", sep).option("header", False).csv(path)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str, sep: str = ","
) -> DataFrame:
    """Read back text written by :func:`write_delimited` with its column types."""
    return spark.read.schema(schema).option("sep", sep).option("header", False).csv(path)
