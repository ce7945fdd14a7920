"""Item-item cosine similarity over co-raters.

For two items ``a < b`` a co-rating is a pair of rating rows of the same user,
one on each item.  With ``x`` the rating on ``a`` and ``y`` on ``b``::

    score = sum(x*y) / (sqrt(sum(x^2)) * sqrt(sum(y^2)))     (0 if the denominator is 0)

The norms run over co-raters only and nothing is mean-centred.  Every pair of
rows counts, so a repeated rating row counts twice.

Plan: the ratings are self-joined on the user with ``a < b`` inside the join
condition (no Cartesian product, each unordered pair once), and the four sums
are aggregated right after the join, so Spark combines them map-side before
the shuffle on the item pair.  The join is a sort-merge join on the user even
when the ratings would fit a broadcast: a broadcast leaves all pair
generation to the tasks of the scan, while the shuffle spreads it over all
tasks.  A user with m ratings makes about m^2 / 2 pairs, which no splitting by
bytes foresees: the ratings of a heavy user are dealt into blocks, and every
pair of blocks is a join key of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkyard.session import cut_lineage


def _cosine(sxy: Column, sxx: Column, syy: Column) -> Column:
    denominator = F.sqrt(sxx) * F.sqrt(syy)
    return F.when(denominator != 0, sxy / denominator).otherwise(F.lit(0.0))


# Ratings of one user from which they are dealt into blocks.
BLOCK_ROWS = 5000


def co_rating_sums(
    ratings: DataFrame, user: str = "user_id", item: str = "movie_id", rating: str = "rating", block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """``(item1, item2, sxy, sxx, syy, num_pairs)`` over co-ratings with item1 < item2."""
    rows = ratings.where(F.col(rating).isNotNull()).select(
        F.col(user).alias("u"), F.col(item).alias("i"), F.col(rating).cast("double").alias("r")
    )
    # Written first: there are few heavy users, and Spark then knows it.
    heavy = cut_lineage(
        rows.groupBy(F.col("u").alias("_u")).count().where(F.col("count") > block_rows)
        .select("_u", F.ceil(F.col("count") / block_rows).alias("_blocks")),
        "heavy-users",
    )
    blocks = F.coalesce("_blocks", F.lit(1))
    dealt = rows.join(heavy, F.col("u") == F.col("_u"), "left").select(
        "u", "i", "r", F.pmod(F.xxhash64("i"), blocks).alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    )
    a = dealt.alias("a")
    b = dealt.alias("b").hint("merge")
    same_blocks = (F.col("a.own") == F.col("b.other")) & (F.col("a.other") == F.col("b.own"))
    pairs = a.join(b, (F.col("a.u") == F.col("b.u")) & same_blocks & (F.col("a.i") < F.col("b.i")))
    return pairs.groupBy(F.col("a.i").alias("item1"), F.col("b.i").alias("item2")).agg(
        F.sum(F.col("a.r") * F.col("b.r")).alias("sxy"),
        F.sum(F.col("a.r") * F.col("a.r")).alias("sxx"),
        F.sum(F.col("b.r") * F.col("b.r")).alias("syy"),
        F.count(F.lit(1)).alias("num_pairs"),
    )


def item_similarity(
    ratings: DataFrame, user: str = "user_id", item: str = "movie_id", rating: str = "rating"
) -> DataFrame:
    """``(movie1, movie2, score, num_pairs)`` for every co-rated pair of items."""
    sums = co_rating_sums(ratings, user, item, rating)
    return sums.select(
        F.col("item1").alias("movie1"),
        F.col("item2").alias("movie2"),
        _cosine(F.col("sxy"), F.col("sxx"), F.col("syy")).alias("score"),
        F.col("num_pairs"),
    )


def similarity_to(
    ratings: DataFrame,
    target: int,
    user: str = "user_id",
    item: str = "movie_id",
    rating: str = "rating",
) -> DataFrame:
    """``(similar_id, score, num_pairs)`` of every item co-rated with ``target``.

    Equal to the pairs of :func:`item_similarity` that contain ``target``, but
    only the ratings of users who rated ``target`` are joined, so the work is
    proportional to those users' ratings rather than to all pairs.
    """
    rows = ratings.where(F.col(rating).isNotNull()).select(
        F.col(user).alias("u"), F.col(item).alias("i"), F.col(rating).cast("double").alias("r")
    )
    anchor = rows.where(F.col("i") == F.lit(target)).select("u", F.col("r").alias("x"))
    others = rows.where(F.col("i") != F.lit(target)).select("u", "i", F.col("r").alias("y"))
    pairs = anchor.join(others, "u")
    sums = pairs.groupBy(F.col("i").alias("similar_id")).agg(
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
        F.count(F.lit(1)).alias("num_pairs"),
    )
    return sums.select(
        "similar_id", _cosine(F.col("sxy"), F.col("sxx"), F.col("syy")).alias("score"), "num_pairs"
    )
