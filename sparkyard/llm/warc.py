"""WARC archives of web pages, and captures put together from their records.

A page is archived as three records: the request, the response (or a revisit,
if the archive has the same payload already) and metadata.  Request and metadata
name the response they belong to in ``WARC-Concurrent-To``; reading joins the
three by it into one nested row per capture.  Other archivers let the response name
the request instead, which reading follows too.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.session import cut_lineage, cut_lineage_measured

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_END = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Payload bytes of records that a task hands over at once.
_BATCH_BYTES = 16 << 20
# Pages are written by size, each size up to eight times the one before, so that a file has room for a known number.
_SMALLEST_SIZE = 8 << 10

_RECORDS = (
    "record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
    "fields map<string,string>, payload binary, payload_bytes bigint, payload_digest string"
)


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of a string's UTF-8 bytes in upper-case base32."""
    digits = F.sha1(text.cast("binary"))
    letters = []
    for group in range(8):
        # Five hexadecimal digits are four base32 letters.
        value = F.conv(F.substr(digits, F.lit(5 * group + 1), F.lit(5)), 16, 10).cast("int")
        letters += [F.substr(F.lit(_BASE32), F.shiftright(value, s).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for s in (15, 10, 5, 0)]
    return F.concat(*letters)


def _record(kind: str | Column, record_id: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """A record less the two line ends after it; a header with a null value is left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: <"), record_id, F.lit(">"))]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws(_END, F.lit("WARC/1.1"), *lines), F.lit(2 * _END), block)


def write_archives(
    pages: DataFrame,
    path: str,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 0,
    file_bytes: int = 128 << 20,
) -> None:
    """Write gzipped archives of ``pages`` into the new folder ``path``.

    Every row is a capture of its own, also without an id or with a repeated
    one.  Of rows with equal payloads of at least ``min_revisit_bytes``, one with
    the largest id is a response and the others revisit it.  A null payload is
    empty, a null address is left out.  A null id is written as ``none`` and is
    the smallest.  A file holds payloads of ``file_bytes`` at most, or one larger page.
    """
    rows = pages.select(
        pages[page_id].cast("string").alias("id"),
        pages[page_id].alias("page_id"),
        F.regexp_replace(pages[url].cast("string"), r"[\r\n]", " ").alias("url"),
        F.coalesce(pages[html].cast("string"), F.lit("")).alias("html"),
        F.expr("uuid()").alias("row"),
    ).withColumn("digest", base32_sha1(F.col("html")))
    smaller = F.octet_length("html") / _SMALLEST_SIZE
    rows = rows.withColumn("size", F.when(smaller <= 1, 0).otherwise(F.ceil(F.log(8.0, smaller))).cast("int"))
    # Written first, so that a task that runs again gives its rows the same identifiers.
    rows, seen = cut_lineage_measured(rows, "pages", sizes=F.expr("bit_or(shiftleft(1, size))"))
    # Written first, so that Spark knows how few they are before it plans the join with the texts.
    repeated = cut_lineage(
        rows.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest").agg(F.max(F.struct("page_id", "row")).alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select(F.col("digest").alias("_digest"), F.col("original")),
        "repeated-payloads",
    )
    joined = rows.join(repeated, F.col("digest") == F.col("_digest"), "left")

    def name(page: Column, row: Column) -> Column:
        return F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(":"), F.col("digest"), F.lit(":"), row)

    def angled(uri: Column) -> Column:
        return F.concat(F.lit("<"), uri, F.lit(">"))

    own = name(F.col("page_id"), F.col("row"))
    revisit = F.col("original").isNotNull() & (F.col("row") != F.col("original.row"))
    date = ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    target = ("WARC-Target-URI", F.col("url"))
    together = ("WARC-Concurrent-To", angled(own))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
        F.octet_length("html").cast("string"), F.lit(2 * _END),
    )
    response = _record(
        F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        own,
        [
            date, target, ("Content-Type", F.lit("application/http; msgtype=response")),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
            ("WARC-Profile", F.when(revisit, F.lit(_REVISIT_PROFILE))),
            ("WARC-Refers-To", F.when(revisit, angled(name(F.col("original.page_id"), F.col("original.row"))))),
        ],
        F.when(revisit, http).otherwise(F.concat(http, F.col("html"))),
    )
    request = _record(
        "request", F.concat(own, F.lit(":request")),
        [date, target, together, ("Content-Type", F.lit("application/http; msgtype=request"))],
        F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{2 * _END}")),
    )
    metadata = _record(
        "metadata", F.concat(own, F.lit(":metadata")),
        [date, target, together, ("Content-Type", F.lit("application/warc-fields"))],
        F.concat(F.lit("page-id: "), F.coalesce("id", F.lit("none")), F.lit(_END)),
    )
    sizes = seen["sizes"] or 1
    for size in range(sizes.bit_length()):
        if sizes >> size & 1:
            records = joined.where(F.col("size") == size).select(F.explode(F.array(request, response, metadata)).alias("value"))
            pages_per_file = max(1, file_bytes // (_SMALLEST_SIZE * 8**size))
            records.write.mode("append").option("lineSep", 2 * _END).option("maxRecordsPerFile", 3 * pages_per_file).text(path, compression="gzip")


def _fields(lines: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to an empty one, by lower-case name."""
    found = {}
    while (line := lines.readline().decode("utf-8", "replace").rstrip("\r\n")):
        name, _, value = line.partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def parse_records(archive: bytes) -> Iterator[dict]:
    """The records of one archive file, gzipped as a whole, by record or not at all."""
    raw = io.BytesIO(archive)
    file = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if archive[:2] == b"\x1f\x8b" else raw
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = _fields(file)
        block = io.BytesIO(file.read(int(head["content-length"])))
        kind = head.get("warc-type")
        record = {
            "record_type": kind,
            "record_id": head.get("warc-record-id", "").strip("<>"),
            "concurrent_to": head["warc-concurrent-to"].strip("<>") if "warc-concurrent-to" in head else None,
            "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
            "target_uri": head.get("warc-target-uri"),
        }
        if kind in ("response", "revisit"):
            block.readline()
            fields = _fields(block)
            if kind == "response":
                payload = block.read()
                record |= {
                    "payload": payload, "payload_bytes": len(payload),
                    "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                }
            else:
                record |= {
                    "payload_bytes": int(fields["content-length"]) if "content-length" in fields else None,
                    "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:"),
                }
            record["fields"] = fields
        else:
            record["fields"] = _fields(block)
        yield record


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in the folder ``path``; each file is read by one task."""
    files = spark.read.format("binaryFile").load(path).select("content")
    kinds = spark.createDataFrame([], _RECORDS).schema

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(kinds)
        held, size = [], 0
        for batch in batches:
            for content in batch.column("content"):
                for record in parse_records(content.as_py()):
                    record["fields"] = list(record["fields"].items())
                    held.append(record)
                    size += 500 + len(record.get("payload") or b"")
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema=schema)
                        held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema=schema)

    return files.mapInArrow(parse, kinds)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per response or revisit, with its request and metadata where the archive has them.

    Returns ``(capture_id, target_uri, response, request, metadata)``.  A record
    belongs to the response that it names or that names it, or to the one that
    belongs to the record it names.  An identifier names one record: copies of a
    record are one.  Records that belong to no response are left out.  Columns
    missing from ``records``, such as a dropped ``payload``, are missing from the
    nested rows.
    """
    content = [c for c in records.columns if c not in ("record_id", "concurrent_to", "target_uri")]

    def one(condition: Column, value: Column) -> Column:
        return F.first(F.when(condition, value), ignorenulls=True)

    is_response = F.col("record_type").isin("response", "revisit")
    own = F.when(is_response, F.col("record_id")).otherwise(F.coalesce("concurrent_to", "record_id"))
    # A response that names another record also leaves its own identifier there.
    places = F.array(F.struct(own.alias("at"), F.lit(None).cast("string").alias("response_id")))
    named = F.array(F.struct(F.col("concurrent_to").alias("at"), F.col("record_id").alias("response_id")))
    places = F.when(is_response & F.col("concurrent_to").isNotNull(), F.concat(places, named)).otherwise(places)
    placed = records.withColumn("_place", F.explode(places))
    content_here = F.col("_place.response_id").isNull()
    parts = placed.groupBy(F.col("_place.at").alias("_at")).agg(
        F.first("_place.response_id", ignorenulls=True).alias("_response_id"),
        one(is_response & content_here, F.col("target_uri")).alias("target_uri"),
        one(is_response & content_here, F.struct(*content)).alias("response"),
        *[one(F.col("record_type") == kind, F.struct("record_id", "fields")).alias(kind) for kind in ("request", "metadata")],
    )
    together = parts.groupBy(F.coalesce("_response_id", "_at").alias("capture_id")).agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in ("target_uri", "response", "request", "metadata")]
    )
    return together.where(F.col("response").isNotNull())
