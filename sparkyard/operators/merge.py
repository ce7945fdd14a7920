"""Keyed "latest value wins" tables.

A keyed table keeps one row per key: the row with the greatest version
columns.  Merging a batch unions it with the current rows and keeps the
greatest per key.  Taking a maximum is associative, commutative and
idempotent, so loading a feed in any split into batches gives the same table
as one load, and merging the same batch twice changes nothing.

A merge writes the batch's own keys beside the rows that are there, and readers
take the greatest per key, so a small batch costs little however large the table
is.  Once several batches lie side by side, they are written as one.  Rows are never
changed in place: a failed merge leaves the table as it was.  Merges may overlap: one
that finds its version taken is added to the version that was quicker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.sources.versions import commit_version, newest_version, read_folders, write_version_data


def latest_per_key(rows: DataFrame, keys: Sequence[str], versions: Sequence[str], values: Sequence[str] = ()) -> DataFrame:
    """One row per key: the greatest ``versions`` tuple, then the greatest ``values``.

    Computed as ``max(struct(...))`` per key, which Spark combines map-side.
    """
    ranked = F.max(F.struct(*[F.col(c) for c in list(versions) + list(values)])).alias("_best")
    best = rows.groupBy(*keys).agg(ranked)
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in list(versions) + list(values)])


def merge_into(
    spark: SparkSession,
    table_path: str,
    batch: DataFrame,
    keys: Sequence[str],
    versions: Sequence[str],
    values: Sequence[str] = (),
    max_parts: int = 8,
) -> DataFrame:
    """Merge ``batch`` into the keyed table at ``table_path`` and return the new version.

    New keys are inserted; a key is updated only by a row with a greater
    version tuple.  With more than ``max_parts`` parts, the newest ones are written
    as one: those that together have at least as many rows as the part before them,
    so that a row is written again only when its part has about doubled.
    """
    columns = (keys, versions, values)
    added = write_version_data(latest_per_key(batch, *columns), table_path)
    while True:
        number, parts = newest_version(spark, table_path)
        parts = [*parts, added]
        if len(parts) > max_parts:
            parts = _fold_newest(spark, table_path, parts, *columns)
        if commit_version(spark, table_path, number + 1, parts):
            return _greatest(spark, table_path, parts, *columns)


def read_keyed(
    spark: SparkSession, table_path: str, keys: Sequence[str], versions: Sequence[str], values: Sequence[str] = ()
) -> DataFrame | None:
    """The current version of a table that :func:`merge_into` keeps, or None if it has none."""
    parts = newest_version(spark, table_path)[1]
    return _greatest(spark, table_path, parts, keys, versions, values) if parts else None


def _greatest(spark: SparkSession, table_path: str, parts: list[str], *columns: Sequence[str]) -> DataFrame:
    rows = read_folders(spark, table_path, parts)
    return rows if len(parts) == 1 else latest_per_key(rows, *columns)


def _fold_newest(spark: SparkSession, table_path: str, parts: list[str], *columns: Sequence[str]) -> list[str]:
    """``parts`` with the last two or more of them written as one."""
    sizes = [read_folders(spark, table_path, [part]).count() for part in parts]
    first = len(parts) - 2
    while first and sum(sizes[first:]) >= sizes[first - 1]:
        first -= 1
    return parts[:first] + [write_version_data(_greatest(spark, table_path, parts[first:], *columns), table_path)]
