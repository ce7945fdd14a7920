"""Spending reports over customer order lines.

Amounts are summed as exact two-place decimals, so totals do not depend on
row order or partitioning the way floating-point sums do.  Refunds, zeros,
outliers and repeated lines all count as delivered.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.functions.units import money
from sparkyard.sources.tables import read_table


def customer_spend(purchases: DataFrame, ascending: bool = False) -> DataFrame:
    """``(customer_id, total_spend)``: exact spend per customer, biggest first by default."""
    totals = purchases.groupBy("customer_id").agg(
        F.sum(money(F.col("amount"))).cast("decimal(18,2)").alias("total_spend")
    )
    spend = F.col("total_spend").asc_nulls_last() if ascending else F.col("total_spend").desc_nulls_last()
    return totals.orderBy(spend, F.col("customer_id").asc())


CUSTOMER_SPEND_SQL = """
SELECT customer_id, CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_spend
FROM purchases GROUP BY customer_id ORDER BY total_spend DESC NULLS LAST, customer_id
"""


def customer_spend_rounded(purchases: DataFrame) -> DataFrame:
    """``(customer_id, total_spend)``, smallest first; amounts are summed as they are and the total is rounded once."""
    exact = F.sum(F.col("amount").cast("decimal(28,10)"))
    totals = purchases.groupBy("customer_id").agg(F.round(exact, 2).cast("decimal(18,2)").alias("total_spend"))
    return totals.orderBy(F.col("total_spend").asc_nulls_last(), "customer_id")


CUSTOMER_SPEND_ROUNDED_SQL = """
SELECT customer_id, CAST(ROUND(SUM(CAST(amount AS DECIMAL(28,10))), 2) AS DECIMAL(18,2)) AS total_spend
FROM purchases GROUP BY customer_id ORDER BY total_spend ASC NULLS LAST, customer_id
"""


def customer_spend_sql(spark: SparkSession, purchases: DataFrame) -> DataFrame:
    """The same report written in SQL over a named view."""
    view = f"purchases_{uuid.uuid4().hex}"
    purchases.createTempView(view)
    return spark.sql(
        f"""
        SELECT customer_id, CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_spend
        FROM `{view}` GROUP BY customer_id
        ORDER BY total_spend DESC NULLS LAST, customer_id
        """
    )


def customer_order_summary(purchases: DataFrame) -> DataFrame:
    """``(customer_id, lines, refunds, gross, net, distinct_items)`` per customer.

    Lines are first reduced to one row per (customer, item), so distinct
    items are a plain count and no row is duplicated to count them.
    """
    amount = money(F.col("amount"))
    per_item = purchases.groupBy("customer_id", "item_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(amount < 0, F.lit(1))).alias("refunds"),
        F.sum(F.when(amount > 0, amount)).alias("gross"),
        F.sum(amount).alias("net"),
    )
    return per_item.groupBy("customer_id").agg(
        F.sum("lines").alias("lines"),
        F.sum("refunds").alias("refunds"),
        F.coalesce(F.sum("gross"), F.lit(0)).cast("decimal(18,2)").alias("gross"),
        F.sum("net").cast("decimal(18,2)").alias("net"),
        F.count("item_id").alias("distinct_items"),
    )


CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT customer_id, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE CAST(amount AS DECIMAL(18,2)) < 0) AS refunds,
       CAST(COALESCE(SUM(CASE WHEN CAST(amount AS DECIMAL(18,2)) > 0 THEN CAST(amount AS DECIMAL(18,2)) END), 0)
            AS DECIMAL(18,2)) AS gross,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS net,
       COUNT(DISTINCT item_id) AS distinct_items
FROM purchases GROUP BY customer_id
"""


def customer_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_spend(read_table(spark, data_dir, "purchases"))


def customer_spend_rounded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per customer to two places, smallest first: the ascending form of the report."""
    return customer_spend_rounded(read_table(spark, data_dir, "purchases"))


def customer_spend_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_spend_sql(spark, read_table(spark, data_dir, "purchases"))


def customer_order_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_order_summary(read_table(spark, data_dir, "purchases"))
