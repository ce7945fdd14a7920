"""Tables kept as a series of versions.

The rows of a version lie in one or more folders.  A small file, ``version-<n>``,
names them and makes them the current ones.  Folders are never changed, so the next
version may keep some of them and add others.  The file appears in one step and
is never overwritten, so readers see one version or the next, and of two writers
that try for the same number only one succeeds.  That holds on file systems whose
rename is atomic, as HDFS is.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def newest_version(spark: SparkSession, table_path: str) -> tuple[int, list[str]]:
    """Number and data folders of the current version, by name; ``(0, [])`` before the first."""
    table, fs = _file_system(spark, table_path)
    names = [status.getPath().getName() for status in fs.listStatus(table)] if fs.exists(table) else []
    number = max((int(m[1]) for m in map(re.compile(r"version-(\d+)").fullmatch, names) if m), default=0)
    if not number:
        return 0, []
    jvm = spark.sparkContext._jvm
    file = fs.open(jvm.org.apache.hadoop.fs.Path(table, f"version-{number}"))
    try:
        folders = jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8").split()
    finally:
        file.close()
    return number, folders


def read_folders(spark: SparkSession, table_path: str, folders: Sequence[str]) -> DataFrame:
    """The rows of some of a table's data folders."""
    return spark.read.parquet(*[f"{table_path.rstrip('/')}/{folder}" for folder in folders])


def write_version_data(rows: DataFrame, table_path: str) -> str:
    """Write ``rows`` to a new folder of the table, not yet visible to readers."""
    folder = f"data-{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(f"{table_path.rstrip('/')}/{folder}")
    return folder


def commit_version(spark: SparkSession, table_path: str, number: int, folders: Sequence[str]) -> bool:
    """Make ``folders`` the table's version ``number``; False if that number is taken."""
    table, fs = _file_system(spark, table_path)
    jvm = spark.sparkContext._jvm
    draft = jvm.org.apache.hadoop.fs.Path(table, f"draft-{uuid.uuid4().hex}")
    file = fs.create(draft, False)
    try:
        file.write(bytearray("\n".join(folders).encode()))
    finally:
        file.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(table.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    target = jvm.org.apache.hadoop.fs.Path(table, f"version-{number}")
    try:
        context.rename(context.makeQualified(draft), context.makeQualified(target), options)
        return True
    except Exception:
        if not fs.exists(target):
            raise
        fs.delete(draft, False)
        return False


def publish(rows: DataFrame, table_path: str) -> DataFrame:
    """Replace the table's rows by ``rows`` and return them as published."""
    spark = rows.sparkSession
    folder = write_version_data(rows, table_path)
    while not commit_version(spark, table_path, newest_version(spark, table_path)[0] + 1, [folder]):
        pass
    return read_folders(spark, table_path, [folder])


def read_published(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The current version of the table, or None if it has none."""
    folders = newest_version(spark, table_path)[1]
    return read_folders(spark, table_path, folders) if folders else None
