"""Word frequencies over book lines.

Three tokenisers answer three questions:

* ``word_count_unicode``: case-folded words split on anything that is not a
  Unicode letter, decimal digit or underscore (``señor`` stays whole);
* ``word_count_ascii``: words split on anything outside ``[A-Za-z0-9_]``
  (``señor`` gives ``se`` and ``or``), then lower-cased;
* ``word_count_raw``: white-space separated tokens exactly as written, shown
  afterwards with their non-ASCII characters removed; tokens that differ
  only in non-ASCII characters keep separate rows.

Tokenising is a JVM-side ``split`` + ``explode``; counts are combined map-side
before the shuffle on the word, so a very frequent word costs no more than a
rare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.functions.text import ascii_only, ascii_words, unicode_words, whitespace_tokens
from sparkyard.operators.ranking import top_k_per_group
from sparkyard.operators.sketches import heavy_hitters
from sparkyard.session import cut_lineage, scratch_path
from sparkyard.sources.tables import read_table


def _count_words(lines: DataFrame, words, keep_empty: bool = False) -> DataFrame:
    exploded = lines.select(F.explode(words(F.col("value"), keep_empty)).alias("word"))
    return exploded.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_unicode(lines: DataFrame, keep_empty: bool = False) -> DataFrame:
    """``(word, n)``: Unicode words, rarest first, ties by word.

    ``keep_empty`` also counts the empty pieces the split leaves behind.
    """
    return _count_words(lines, unicode_words, keep_empty).orderBy(F.col("n").asc(), F.col("word").asc())


def word_count_ascii(lines: DataFrame, keep_empty: bool = False) -> DataFrame:
    """``(word, n)``: ASCII words, rarest first, ties by word.

    ``keep_empty`` also counts the empty pieces the split leaves behind.
    """
    return _count_words(lines, ascii_words, keep_empty).orderBy(F.col("n").asc(), F.col("word").asc())


def word_count_raw(lines: DataFrame) -> DataFrame:
    """``(token, word, n)``: raw tokens counted first, then shown in ASCII.

    The ASCII form is computed after the count, once per distinct token.
    """
    counts = lines.select(F.explode(whitespace_tokens(F.col("value"))).alias("token")).groupBy(
        "token"
    ).agg(F.count(F.lit(1)).alias("n"))
    shown = counts.select("token", ascii_only(F.col("token")).alias("word"), "n")
    return shown.where(F.col("word") != F.lit(""))


def words_per_book(book_lines: DataFrame) -> DataFrame:
    """``(book_id, lines, words, distinct_words, top_word)`` per book.

    Word counts are aggregated per ``(book_id, word)`` first, then per book;
    the top word is the greatest count, ties by the smaller word.
    """
    lines = book_lines.groupBy("book_id").agg(F.count(F.lit(1)).alias("lines"))
    per_book = _words_by_book(book_lines).groupBy("book_id").agg(
        F.sum("n").alias("words"),
        F.count(F.lit(1)).alias("distinct_words"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("word").alias("word"))).alias("best"),
    )
    joined = lines.join(per_book, "book_id", "left")
    return joined.select(
        "book_id",
        "lines",
        F.coalesce(F.col("words"), F.lit(0)).cast("bigint").alias("words"),
        F.coalesce(F.col("distinct_words"), F.lit(0)).cast("bigint").alias("distinct_words"),
        F.col("best.word").alias("top_word"),
    )


def approx_top_words(book_lines: DataFrame, share: float = 0.001) -> DataFrame:
    """``(word, est_n)``: words holding about ``share`` of all word occurrences or more."""
    words = book_lines.select(F.explode(unicode_words(F.col("value"))).alias("word"))
    return heavy_hitters(words, "word", share, "word", "est_n")


def _words_by_book(book_lines: DataFrame) -> DataFrame:
    words = book_lines.select("book_id", F.explode(unicode_words(F.col("value"))).alias("word"))
    return words.groupBy("book_id", "word").agg(F.count(F.lit(1)).alias("n"))


def book_keywords(book_lines: DataFrame, k: int = 10) -> DataFrame:
    """``(book_id, rank, word, n, score)``: the ``k`` words that set each book apart.

    A word scores its occurrences in the book times ``ln((books + 1) / (books
    with the word + 1))``, rounded to six places.  Ties go to the word that is
    more frequent in the book, then to the first in order.
    """
    counts = cut_lineage(_words_by_book(book_lines), "book-words")
    books = book_lines.select("book_id").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("books"))
    scored = counts.join(spread, "word").withColumn("score", F.round(F.col("n") * F.log((books + 1) / (F.col("books") + 1)), 6))
    best = top_k_per_group(scored, ["book_id"], [F.col("score").desc(), F.col("n").desc(), F.col("word").asc()], k)
    return best.select("book_id", "rank", "word", "n", "score")


# Folders that the words of an index are spread over.
INDEX_PARTS = 64


def _index_part(word: Column) -> Column:
    return F.pmod(F.crc32(word.cast("binary")), F.lit(INDEX_PARTS)).cast("int")


def write_word_index(book_lines: DataFrame, path: str) -> DataFrame:
    """Write ``(word, book_id, n, lines)`` to ``path`` for :func:`look_up_word` and return it.

    ``lines`` are the numbers of the lines that hold the word, each once, in
    order; ``n`` counts every occurrence.  Words are sorted within their part, so
    that a look-up reads a few pages of one part.
    """
    words = book_lines.select("book_id", "line_no", F.explode(unicode_words(F.col("value"))).alias("word"))
    by_line = words.groupBy("word", "book_id", "line_no").agg(F.count(F.lit(1)).alias("n"))
    index = by_line.groupBy("word", "book_id").agg(F.sum("n").alias("n"), F.sort_array(F.collect_list(F.col("line_no").cast("int"))).alias("lines"))
    parts = index.withColumn("part", _index_part(F.col("word"))).repartition("part").sortWithinPartitions("part", "word", "book_id")
    parts.write.partitionBy("part").parquet(path)
    return book_lines.sparkSession.read.schema(parts.schema).parquet(path).drop("part")


def look_up_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """``(book_id, n, lines)`` of one word, whatever its case, from an index at ``path``."""
    wanted = F.lower(F.lit(word))
    return spark.read.parquet(path).where((F.col("part") == _index_part(wanted)) & (F.col("word") == wanted)).select("book_id", "n", "lines")


# SQL stating the result.  Java's \p{L} and \p{Nd} classes are written for RE2 as \pL
# and \p{Nd}; white space as the explicit Unicode White_Space set.
WORD_COUNT_UNICODE_SQL = r"""
SELECT word, COUNT(*) AS n FROM (
  SELECT UNNEST(REGEXP_SPLIT_TO_ARRAY(LOWER(value), '[^\pL\p{Nd}_]+')) AS word FROM book_lines)
WHERE word <> '' GROUP BY word ORDER BY n, word
"""

WORD_COUNT_UNICODE_WITH_EMPTY_SQL = r"""
SELECT word, COUNT(*) AS n FROM (
  SELECT UNNEST(REGEXP_SPLIT_TO_ARRAY(LOWER(value), '[^\pL\p{Nd}_]+')) AS word FROM book_lines)
GROUP BY word ORDER BY n, word
"""

WORD_COUNT_ASCII_SQL = r"""
SELECT word, COUNT(*) AS n FROM (
  SELECT LOWER(UNNEST(REGEXP_SPLIT_TO_ARRAY(value, '[^A-Za-z0-9_]+'))) AS word FROM book_lines)
WHERE word <> '' GROUP BY word ORDER BY n, word
"""

WORD_COUNT_ASCII_WITH_EMPTY_SQL = r"""
SELECT word, COUNT(*) AS n FROM (
  SELECT LOWER(UNNEST(REGEXP_SPLIT_TO_ARRAY(value, '[^A-Za-z0-9_]+'))) AS word FROM book_lines)
GROUP BY word ORDER BY n, word
"""

WORD_COUNT_RAW_SQL = r"""
SELECT token, REGEXP_REPLACE(token, '[^\x00-\x7F]', '', 'g') AS word, n FROM (
  SELECT token, COUNT(*) AS n FROM (
    SELECT UNNEST(REGEXP_SPLIT_TO_ARRAY(value, '[\t\n\x0B\f\r\x{85}\pZ]+')) AS token FROM book_lines)
  WHERE token <> '' GROUP BY token)
WHERE REGEXP_REPLACE(token, '[^\x00-\x7F]', '', 'g') <> ''
"""

WORDS_PER_BOOK_SQL = r"""
WITH w AS (
  SELECT book_id, word, COUNT(*) AS n FROM (
    SELECT book_id, UNNEST(REGEXP_SPLIT_TO_ARRAY(LOWER(value), '[^\pL\p{Nd}_]+')) AS word FROM book_lines)
  WHERE word <> '' GROUP BY book_id, word),
b AS (SELECT book_id, SUM(n) AS words, COUNT(*) AS distinct_words,
             ARG_MIN(word, (-n, word)) AS top_word FROM w GROUP BY book_id),
l AS (SELECT book_id, COUNT(*) AS lines FROM book_lines GROUP BY book_id)
SELECT l.book_id, l.lines, CAST(COALESCE(b.words, 0) AS BIGINT) AS words,
       CAST(COALESCE(b.distinct_words, 0) AS BIGINT) AS distinct_words, b.top_word
FROM l LEFT JOIN b USING (book_id)
"""


_BOOK_WORDS_SQL = r"""
SELECT book_id, line_no, word FROM (
  SELECT book_id, line_no, UNNEST(REGEXP_SPLIT_TO_ARRAY(LOWER(value), '[^\pL\p{Nd}_]+')) AS word FROM book_lines) WHERE word <> ''
"""

BOOK_KEYWORDS_SQL = f"""
WITH w AS (SELECT book_id, word, COUNT(*) AS n FROM ({_BOOK_WORDS_SQL}) GROUP BY book_id, word),
s AS (SELECT book_id, word, n, ROUND(n * LN(((SELECT COUNT(DISTINCT book_id) FROM book_lines) + 1)
             / (COUNT(*) OVER (PARTITION BY word) + 1)), 6) AS score FROM w),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY book_id ORDER BY score DESC, n DESC, word) AS INTEGER) AS rank FROM s)
SELECT book_id, rank, word, n, score FROM r WHERE rank <= 10
"""

BOOK_WORD_INDEX_SQL = f"""
SELECT word, book_id, COUNT(*) AS n, LIST_SORT(LIST(DISTINCT CAST(line_no AS INTEGER))) AS lines
FROM ({_BOOK_WORDS_SQL}) GROUP BY word, book_id
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_lines")


def word_count_unicode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_unicode(_lines(spark, data_dir))


def word_count_unicode_with_empty_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_unicode(_lines(spark, data_dir), keep_empty=True)


def word_count_ascii_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_ascii(_lines(spark, data_dir))


def word_count_ascii_with_empty_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_ascii(_lines(spark, data_dir), keep_empty=True)


def word_count_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_raw(_lines(spark, data_dir))


def words_per_book_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return words_per_book(_lines(spark, data_dir))


def approx_top_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_words(_lines(spark, data_dir))


def book_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return book_keywords(_lines(spark, data_dir))


def book_word_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_word_index(_lines(spark, data_dir), scratch_path(spark, "word-index"))
