"""Session helpers: shared scratch folders and lineage cuts.

Iterative jobs (breadth-first search, connected components) and jobs that
write intermediate tables need a folder every executor can reach.  That folder
is the cluster's ``spark.checkpoint.dir``; it is read from the session.  Only a
local-mode session without one gets a private temporary folder, so tests and
laptops work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only in local mode."""
    current = _configured_checkpoint_dir(spark)
    if current:
        return current
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sparkyard-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` as a Parquet table under the shared checkpoint folder and read it back.

    Used between the rounds of iterative jobs so that plans stay short and a
    lost executor only costs the current round.  Unlike an eager
    ``checkpoint()``, which runs the plan once to count and again to save,
    the write runs it once; counts on the result read only Parquet footers.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def cut_lineage_measured(df: DataFrame, label: str, **metrics: Column) -> tuple[DataFrame, dict]:
    """Like :func:`cut_lineage`, also returning aggregate ``metrics`` of the written rows.

    The metrics are observed while the rows are written, so they cost no
    extra job.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    seen = Observation(label)
    df.observe(seen, *[expr.alias(name) for name, expr in metrics.items()]).write.parquet(path)
    return spark.read.parquet(path), seen.get


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
