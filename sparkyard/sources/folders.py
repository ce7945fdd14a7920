"""Listing numbered sub-folders on any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def numbered_folders(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers ``n`` of the folders ``<root>/<prefix>=<n>``, ascending.

    A folder counts only once Spark's ``_SUCCESS`` marker is in it, or in one of
    its sub-folders, so a write that failed halfway is never read.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    pattern = re.compile(rf"^{re.escape(prefix)}=(\d+)$")
    found = []
    for status in fs.listStatus(path):
        match = pattern.match(status.getPath().getName())
        if not match:
            continue
        if not (
            fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            or committed_subfolder(spark, status.getPath().toString()) is not None
        ):
            continue
        found.append(int(match.group(1)))
    return sorted(found)


def committed_subfolder(spark: SparkSession, root: str) -> str | None:
    """Path of one sub-folder of ``root`` holding Spark's ``_SUCCESS`` marker, if any.

    The first in name order is taken, so every reader picks the same one.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    names = sorted(
        status.getPath().getName()
        for status in fs.listStatus(path)
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
    )
    return f"{root.rstrip('/')}/{names[0]}" if names else None
