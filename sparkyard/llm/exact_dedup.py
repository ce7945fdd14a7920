"""Exact deduplication with a stateful stream.

Documents are equal if their texts are once white space is deleted.  The stream
keeps one entry of state per digest and never expires it: the document that
stays, how long its text is, and how many documents share the digest.  The state
lives on disk (RocksDB) and in the checkpoint folder, so it outgrows memory, and
a later run can go on where this one ended.  Hits are not taken on trust: all
texts that share a digest are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.llm.hot_keys import join_groups
from sparkyard.session import cut_lineage, scratch_path, unused_name
from sparkyard.streaming.logs import attempt_path, read_batches

# State on disk; many small stores would otherwise reserve megabytes each, so they share what an executor may use.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
}


def without_spaces(text: Column) -> Column:
    """The text less every ASCII white-space character; null is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def digest_groups(spark: SparkSession, keyed_path: str, schema, work_path: str, files_per_trigger: int | None = None) -> DataFrame:
    """``(digest, group_size, keep)`` for every digest below ``keyed_path``, from a stream over its files.

    ``keep`` has the id and length of the document that stays: the longest
    original text, then the smallest id, null last.  Running it again with the
    same ``work_path`` reads only files that are new.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    best = F.min(F.struct((-F.col("n_chars")).alias("less"), F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id")))
    state = reader.parquet(keyed_path).groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), best.alias("best"))
    updates = f"{work_path}/updates"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(attempt_path(updates, batch_id))

    before = {name: spark.conf.get(name, None) for name in _STATE_STORE}
    for name, value in _STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        query = (
            state.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", f"{work_path}/state").trigger(availableNow=True).start()
        )
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()
    # A digest's group only grows: its largest update is the last one.
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in state.schema)
    latest = read_batches(spark, updates, kinds).groupBy("digest").agg(F.max(F.struct("group_size", "best")).alias("last"))
    return latest.select(
        "digest",
        "last.group_size",
        F.struct(F.col("last.best.id").alias("id"), (-F.col("last.best.less")).alias("n_chars")).alias("keep"),
    )


def exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, digest)``: one row per row of ``docs``.

    Of equal texts the one with the most characters stays, then the smallest
    id.  Null and empty texts are equal to each other.  A null id stays only if
    its group has no other.  Rows repeated with the same id and text are all
    marked as kept; :func:`drop_duplicates` leaves one.  An empty table gives
    no rows.  Different texts with one digest raise an error: nothing is
    dropped that has no equal.
    """
    spark = docs.sparkSession
    body = without_spaces(docs[text])
    rows = docs.select(docs[doc_id].alias("doc_id"), F.coalesce(F.char_length(docs[text].cast("string")), F.lit(0)).alias("n_chars"), body.alias("body"))
    work = scratch_path(spark, "exact-duplicates")
    rows.select("doc_id", "n_chars", digest(F.col("body")).alias("digest")).write.parquet(f"{work}/keyed")
    keyed = spark.read.parquet(f"{work}/keyed")
    found = digest_groups(spark, f"{work}/keyed", keyed.schema, work)
    found.write.parquet(f"{work}/groups")
    groups = spark.read.parquet(f"{work}/groups")
    _compare_bytes(rows, groups, digest)
    marked = join_groups(keyed, groups, "digest", "group_size", keyed.count())
    kept = F.col("doc_id").eqNullSafe(F.col("keep.id")) & (F.col("n_chars") == F.col("keep.n_chars"))
    return marked.select("doc_id", F.col("keep.id").alias("keep_id"), "group_size", kept.alias("kept"), "digest")


def _compare_bytes(rows: DataFrame, groups: DataFrame, digest: Callable[[Column], Column]) -> None:
    """Raise an error if texts that share a digest are not all the same."""
    # Short keys of the shared digests tell which few texts to look at; written first,
    # so that Spark knows their size before it plans the join with the texts.
    short = cut_lineage(groups.where(F.col("group_size") > 1).select(F.xxhash64("digest").alias("_short")), "shared-digests")
    hits = rows.withColumn("digest", digest(F.col("body"))).join(short, F.xxhash64("digest") == F.col("_short"), "left_semi")
    # All are the same if the first and the last in order are.  Each task sends only these two of a digest.
    ends = hits.groupBy("digest").agg(F.min("body").alias("first"), F.max("body").alias("last"))
    if ends.where(F.col("first") != F.col("last")).limit(1).count():
        raise ValueError("different texts share a digest: choose a longer digest")


def drop_duplicates(docs: DataFrame, found: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text."""
    # One key for text and id, so that the join leaves repeated rows side by side.
    def key(digest: Column, id_: Column) -> Column:
        return F.concat_ws(" ", digest, id_.cast("string"))

    kept = found.where("kept").select(key(F.col("digest"), F.col("doc_id")).alias("_kept"))
    row = unused_name(docs, "row")
    marked = docs.withColumn(row, key(sha256(without_spaces(docs[text])), docs[doc_id]))
    return marked.join(kept, F.col(row) == F.col("_kept"), "left_semi").dropDuplicates([row]).drop(row)
