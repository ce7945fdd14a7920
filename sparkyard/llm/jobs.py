"""Jobs over the tables of a data folder, each an operator with its production settings.

Results carry ids, counts and digests, small enough to compare two runs; the
operators themselves return texts, ids, spans and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.llm.encoding import encoding_digests
from sparkyard.llm.exact_dedup import exact_duplicates
from sparkyard.llm.language import identify_languages
from sparkyard.llm.matrices import packed_matrices
from sparkyard.llm.packing import pack_documents
from sparkyard.llm.phrases import collocations
from sparkyard.llm.quality import passes, rule_ledger
from sparkyard.llm.credentials import KINDS, find_secrets
from sparkyard.llm.sharding import write_shards
from sparkyard.llm.simhash import near_duplicates
from sparkyard.llm.toxicity import score_toxicity
from sparkyard.llm.warc import captures, read_records, write_archives
from sparkyard.llm.whitening import whiten
from sparkyard.session import scratch_path
from sparkyard.sources.tables import read_table


def tokenizer_file() -> str:
    """The word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as matrices of packed sequences of 4,096 tokens."""
    return packed_matrices(read_table(spark, data_dir, "documents"), tokenizer_file())


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes, in as few sequences of 4,096 tokens as possible."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts by stated format, all spans, and a digest of the stated ones."""
    found = find_secrets(read_table(spark, data_dir, "documents"))

    def of(*kinds: str):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(of(*KINDS)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint in hexadecimal and its component of near copies."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per document, with digests of the ids and of the text they decode to."""
    return encoding_digests(read_table(spark, data_dir, "documents"), tokenizer_file())


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of those equal to it."""
    found = exact_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores; labels of a third of the ids are held out to measure them."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = score_toxicity(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back: what each capture holds."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    # Digests and sizes were taken from the payloads as they were read.
    found = captures(read_records(spark, path).drop("payload"))
    return found.select(
        F.col("metadata.fields")["page-id"].try_cast("bigint").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.record_type").alias("record_type"),
        F.regexp_extract("response.refers_to", r"^urn:page:(-?\d+):", 1).try_cast("bigint").alias("refers_to"),
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document and every page.

    A document's host is its source; a page declares its language in the markup.
    """
    documents = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id",
        F.col("html").alias("text"),
        F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([\w-]+)", 1).alias("declared"),
        F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1).alias("host"),
    )
    both = documents.select("doc_id", "text", F.col("source").alias("host")).unionByName(pages, allowMissingColumns=True)
    found = identify_languages(both, documents, ("doc_id", "page_id"), declared="declared", host="host")
    return found.drop("digest").withColumnRenamed("accepted", "kept")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule ledger of all documents with the verdicts of the base and the prose policy."""
    ledger = rule_ledger(read_table(spark, data_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"),
        (passes("base") & passes("prose-1")).alias("kept"),
        "failure_bits",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written to 24 shards along a Hilbert curve, and where each one is.

    The law ``rows`` says that the shards' numbers of rows differ by at most one.
    """
    stored = write_shards(read_table(spark, data_dir, "documents"), scratch_path(spark, "shards"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return stored.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their eight principal components, in standard deviations.

    The squared deviation fits a bigint up to about three million vectors of unit
    length; beyond that the cast raises an error.
    """
    found = whiten(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("bigint"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 strongest phrases of two or three words."""
    return collocations(read_table(spark, data_dir, "documents"))
