"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns the
documents it keeps, with all their columns; the last one returns the packing.
Between stages the documents are written as Parquet, so that a lost executor
costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.llm.exact_dedup import drop_duplicates, exact_duplicates
from sparkyard.llm.jobs import tokenizer_file
from sparkyard.llm.language import identify_languages, keep_accepted
from sparkyard.llm.packing import pack_documents
from sparkyard.llm.credentials import find_secrets, redact
from sparkyard.llm.simhash import keep_representatives, near_duplicates
from sparkyard.session import cut_lineage
from sparkyard.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is known; the source serves as the host."""
    return keep_accepted(docs, identify_languages(docs, docs, host="source"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each set that differs in white space at most."""
    return drop_duplicates(docs, exact_duplicates(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each component of near copies."""
    return keep_representatives(docs, near_duplicates(docs, shingle_words=4, max_distance=4))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials masked in their texts."""
    masked = redact(find_secrets(docs, with_rows=True))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4,096 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", identified),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
