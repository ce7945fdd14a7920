"""Reports over user profiles.

Profiles arrive as delivered: a row sent twice counts twice, and implausible
ages (0, -1, 999) are kept as their own groups rather than cleaned away.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.sources.tables import read_table


def avg_friends_by_age(people: DataFrame) -> DataFrame:
    """``(age, avg_friends)``: unrounded mean friends per age, NULL age first."""
    return (
        people.groupBy("age")
        .agg(F.avg("friends").alias("avg_friends"))
        .orderBy(F.col("age").asc_nulls_first())
    )


AVG_FRIENDS_BY_AGE_SQL = """
SELECT age, AVG(friends) AS avg_friends FROM people GROUP BY age ORDER BY age NULLS FIRST
"""


def people_count_by_age(people: DataFrame) -> DataFrame:
    """``(age, n)``: profile rows per age, NULL age first."""
    return (
        people.groupBy("age")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("age").asc_nulls_first())
    )


PEOPLE_COUNT_BY_AGE_SQL = """
SELECT age, COUNT(*) AS n FROM people GROUP BY age ORDER BY age NULLS FIRST
"""


def people_under_21(people: DataFrame) -> DataFrame:
    """Profile rows with an age below 21 (NULL ages excluded), unchanged."""
    return people.where(F.col("age") < 21).select("user_id", "name", "age", "friends")


PEOPLE_UNDER_21_SQL = """
SELECT user_id, name, age, friends FROM people WHERE age < 21
"""


def people_age_in_ten_years(people: DataFrame) -> DataFrame:
    """``(user_id, name, age_plus_10)`` for every profile row."""
    return people.select("user_id", "name", (F.col("age") + F.lit(10)).alias("age_plus_10"))


PEOPLE_AGE_IN_TEN_YEARS_SQL = """
SELECT user_id, name, age + 10 AS age_plus_10 FROM people
"""


def teen_people(spark: SparkSession, people: DataFrame, low: int = 13, high: int = 19) -> DataFrame:
    """Profiles aged ``low`` to ``high`` inclusive, selected in SQL over a named view.

    The bounds are passed as named parameters, never spliced into the text.
    """
    view = f"people_{uuid.uuid4().hex}"
    people.createTempView(view)
    return spark.sql(
        f"SELECT user_id, name, age, friends FROM `{view}` WHERE age BETWEEN :low AND :high",
        args={"low": low, "high": high},
    )


TEEN_PEOPLE_SQL = """
SELECT user_id, name, age, friends FROM people WHERE age BETWEEN 13 AND 19
"""


def avg_friends_by_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_friends_by_age(read_table(spark, data_dir, "people"))


def people_count_by_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return people_count_by_age(read_table(spark, data_dir, "people"))


def people_under_21_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return people_under_21(read_table(spark, data_dir, "people"))


def people_age_in_ten_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return people_age_in_ten_years(read_table(spark, data_dir, "people"))


def teen_people_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return teen_people(spark, read_table(spark, data_dir, "people"))
