"""Per-station weather reports.

Readings are matched on the measure name exactly by default; ``match="contains"``
accepts any measure containing the name (so ``TMIN_EST`` counts as ``TMIN``),
as one variant of the station report does.  NULL values and the ``-9999``
sentinel are never readings.  Unit conversion and formatting run after the
aggregation, once per station.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkyard.functions.units import fixed_decimals, is_reading, tenths_celsius_to_fahrenheit
from sparkyard.session import scratch_path
from sparkyard.sources.tables import read_table
from sparkyard.sources.versions import publish


def _measure_is(name: str, match: str) -> Column:
    if match == "exact":
        return F.col("measure") == F.lit(name)
    if match == "contains":
        return F.col("measure").contains(name)
    raise ValueError(f"match must be 'exact' or 'contains', not {match!r}")


def _readings(obs: DataFrame, name: str, match: str) -> DataFrame:
    return obs.where(_measure_is(name, match) & is_reading(F.col("value")))


def station_min_temp(obs: DataFrame, match: str = "exact") -> DataFrame:
    """``(station_id, min_temp_f)``: coldest TMIN per station in °F, coldest first."""
    per_station = _readings(obs, "TMIN", match).groupBy("station_id").agg(F.min("value").alias("m"))
    return per_station.select(
        "station_id", tenths_celsius_to_fahrenheit(F.col("m")).alias("min_temp_f")
    ).orderBy(F.col("min_temp_f").asc(), F.col("station_id").asc())


def station_max_temp(obs: DataFrame, match: str = "exact") -> DataFrame:
    """``(station_id, max_temp_f)``: hottest TMAX per station in °F, hottest first."""
    per_station = _readings(obs, "TMAX", match).groupBy("station_id").agg(F.max("value").alias("m"))
    return per_station.select(
        "station_id", tenths_celsius_to_fahrenheit(F.col("m")).alias("max_temp_f")
    ).orderBy(F.col("max_temp_f").desc(), F.col("station_id").asc())


def station_min_temp_lines(obs: DataFrame) -> DataFrame:
    """``(station_id, line)``: printable ``station<TAB>7.88F`` report lines, coldest first."""
    mins = station_min_temp(obs)
    return mins.select(
        "station_id",
        F.concat(F.col("station_id"), F.lit("\t"), fixed_decimals(F.col("min_temp_f")), F.lit("F")).alias("line"),
        "min_temp_f",
    ).orderBy(F.col("min_temp_f").asc(), F.col("station_id").asc()).drop("min_temp_f")


def station_temp_range(obs: DataFrame) -> DataFrame:
    """``(station_id, min_f, max_f, days)``: extremes and distinct reporting days.

    Readings are first reduced to one row per (station, day), so the days are
    a plain count.
    """
    readings = obs.where(F.col("measure").isin("TMIN", "TMAX") & is_reading(F.col("value")))
    per_day = readings.groupBy("station_id", "obs_date").agg(
        F.min(F.when(F.col("measure") == "TMIN", F.col("value"))).alias("lo"),
        F.max(F.when(F.col("measure") == "TMAX", F.col("value"))).alias("hi"),
    )
    per_station = per_day.groupBy("station_id").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.count(F.lit(1)).alias("days")
    )
    return per_station.select(
        "station_id",
        tenths_celsius_to_fahrenheit(F.col("lo")).alias("min_f"),
        tenths_celsius_to_fahrenheit(F.col("hi")).alias("max_f"),
        "days",
    )


def station_yearly_precip(obs: DataFrame) -> DataFrame:
    """``(station_id, year, precip_mm, days)`` over distinct PRCP readings."""
    readings = (
        obs.where((F.col("measure") == "PRCP") & is_reading(F.col("value")))
        .select("station_id", "obs_date", "value")
        .distinct()
    )
    per_year = readings.groupBy(
        "station_id", F.floor(F.col("obs_date") / 10000).cast("int").alias("year")
    ).agg(F.sum(F.col("value").cast("double")).alias("total"), F.count(F.lit(1)).alias("days"))
    return per_year.select("station_id", "year", (F.col("total") / 10).alias("precip_mm"), "days")


def check_readings(obs: DataFrame) -> DataFrame:
    """TMIN, TMAX and PRCP readings with ``reason``: the first check they fail, NULL if none.

    Checks in order: 'value_missing' (NULL, NaN or the sentinel), 'quality_failed'.
    """
    missing = ~F.coalesce(is_reading(F.col("value")), F.lit(False)) | F.isnan("value")
    reason = F.when(missing, "value_missing").when(F.col("q_flag").isNotNull(), "quality_failed")
    return obs.where(F.col("measure").isin("TMIN", "TMAX", "PRCP")).withColumn("reason", reason)


def daily_weather(checked: DataFrame) -> DataFrame:
    """``(station_id, obs_date, tmin_f, tmax_f, precip_mm)`` for each day with an accepted reading."""
    def value(measure: str) -> Column:
        return F.when(F.col("measure") == measure, F.col("value"))

    days = checked.where(F.col("reason").isNull()).groupBy("station_id", "obs_date").agg(
        F.min(value("TMIN")).alias("low"), F.max(value("TMAX")).alias("high"), F.max(value("PRCP")).alias("rain")
    )
    return days.select(
        "station_id", "obs_date",
        tenths_celsius_to_fahrenheit(F.col("low")).alias("tmin_f"),
        tenths_celsius_to_fahrenheit(F.col("high")).alias("tmax_f"),
        (F.col("rain").cast("double") / 10).alias("precip_mm"),
    )


def weather_daily_table(obs: DataFrame, tables_dir: str) -> DataFrame:
    """Publish the tables ``daily`` and ``quarantine`` below ``tables_dir`` and return the first.

    Every reading is either in a day or in quarantine, with its reason.
    """
    checked = check_readings(obs)
    publish(checked.where(F.col("reason").isNotNull()), f"{tables_dir}/quarantine")
    return publish(daily_weather(checked), f"{tables_dir}/daily")


def station_month_anomalies(obs: DataFrame) -> DataFrame:
    """``(station_id, year, month, days, mean_f, normal_f, anomaly_f)``: each month against other years.

    A day's temperature is the mean of its lowest and highest.  ``normal_f`` is
    the mean of the same month's means in all other years, NULL without any.
    """
    days = daily_weather(check_readings(obs)).where(F.col("tmin_f").isNotNull() & F.col("tmax_f").isNotNull())
    months = days.groupBy(
        "station_id",
        F.expr("obs_date div 10000").cast("int").alias("year"),
        F.expr("obs_date div 100 % 100").cast("int").alias("month"),
    ).agg(F.count(F.lit(1)).alias("days"), F.avg((F.col("tmin_f") + F.col("tmax_f")) / 2).alias("mean_f"))
    years = Window.partitionBy("station_id", "month")
    others = F.count(F.lit(1)).over(years) - 1
    normal = F.when(others > 0, (F.sum("mean_f").over(years) - F.col("mean_f")) / others)
    return months.withColumn("normal_f", normal).withColumn("anomaly_f", F.col("mean_f") - F.col("normal_f"))


def _fahrenheit_sql(col: str) -> str:
    return f"ROUND(CAST({col} AS DOUBLE) * 0.1::DOUBLE * 1.8::DOUBLE + 32.0::DOUBLE, 2)"


STATION_MIN_TEMP_SQL = f"""
SELECT station_id, {_fahrenheit_sql('MIN(value)')} AS min_temp_f FROM observations
WHERE measure = 'TMIN' AND value IS NOT NULL AND value <> -9999
GROUP BY station_id ORDER BY min_temp_f, station_id
"""

STATION_MIN_TEMP_CONTAINS_SQL = f"""
SELECT station_id, {_fahrenheit_sql('MIN(value)')} AS min_temp_f FROM observations
WHERE measure LIKE '%TMIN%' AND value IS NOT NULL AND value <> -9999
GROUP BY station_id ORDER BY min_temp_f, station_id
"""

STATION_MAX_TEMP_SQL = f"""
SELECT station_id, {_fahrenheit_sql('MAX(value)')} AS max_temp_f FROM observations
WHERE measure = 'TMAX' AND value IS NOT NULL AND value <> -9999
GROUP BY station_id ORDER BY max_temp_f DESC, station_id
"""

STATION_MIN_TEMP_LINES_SQL = f"""
SELECT station_id, station_id || chr(9) || printf('%.2f', min_temp_f) || 'F' AS line FROM (
  SELECT station_id, {_fahrenheit_sql('MIN(value)')} AS min_temp_f FROM observations
  WHERE measure = 'TMIN' AND value IS NOT NULL AND value <> -9999 GROUP BY station_id)
ORDER BY min_temp_f, station_id
"""

STATION_TEMP_RANGE_SQL = f"""
SELECT station_id,
       {_fahrenheit_sql("MIN(CASE WHEN measure = 'TMIN' THEN value END)")} AS min_f,
       {_fahrenheit_sql("MAX(CASE WHEN measure = 'TMAX' THEN value END)")} AS max_f,
       COUNT(DISTINCT obs_date) AS days
FROM observations WHERE measure IN ('TMIN', 'TMAX') AND value IS NOT NULL AND value <> -9999
GROUP BY station_id
"""

STATION_YEARLY_PRECIP_SQL = """
SELECT station_id, CAST(obs_date // 10000 AS INTEGER) AS year,
       SUM(CAST(value AS DOUBLE)) / 10 AS precip_mm, COUNT(*) AS days
FROM (SELECT DISTINCT station_id, obs_date, value FROM observations
      WHERE measure = 'PRCP' AND value IS NOT NULL AND value <> -9999)
GROUP BY 1, 2
"""


WEATHER_DAILY_TABLE_SQL = f"""
SELECT station_id, obs_date,
       {_fahrenheit_sql("MIN(CASE WHEN measure = 'TMIN' THEN value END)")} AS tmin_f,
       {_fahrenheit_sql("MAX(CASE WHEN measure = 'TMAX' THEN value END)")} AS tmax_f,
       CAST(MAX(CASE WHEN measure = 'PRCP' THEN value END) AS DOUBLE) / 10 AS precip_mm
FROM observations WHERE measure IN ('TMIN', 'TMAX', 'PRCP') AND value IS NOT NULL AND value <> -9999 AND NOT ISNAN(value) AND q_flag IS NULL
GROUP BY station_id, obs_date
"""

STATION_MONTH_ANOMALIES_SQL = f"""
WITH m AS (SELECT station_id, CAST(obs_date // 10000 AS INTEGER) AS year, CAST(obs_date // 100 % 100 AS INTEGER) AS month,
                  COUNT(*) AS days, AVG((tmin_f + tmax_f) / 2) AS mean_f
           FROM ({WEATHER_DAILY_TABLE_SQL}) WHERE tmin_f IS NOT NULL AND tmax_f IS NOT NULL GROUP BY ALL),
n AS (SELECT *, (SELECT AVG(o.mean_f) FROM m o WHERE o.station_id = m.station_id AND o.month = m.month AND o.year <> m.year) AS normal_f FROM m)
SELECT *, mean_f - normal_f AS anomaly_f FROM n
"""


def station_min_temp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_min_temp(read_table(spark, data_dir, "observations"))


def station_min_temp_contains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_min_temp(read_table(spark, data_dir, "observations"), match="contains")


def station_max_temp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_max_temp(read_table(spark, data_dir, "observations"))


def station_min_temp_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_min_temp_lines(read_table(spark, data_dir, "observations"))


def station_temp_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_temp_range(read_table(spark, data_dir, "observations"))


def station_yearly_precip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_yearly_precip(read_table(spark, data_dir, "observations"))


def weather_daily_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_daily_table(read_table(spark, data_dir, "observations"), scratch_path(spark, "weather"))


def station_month_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_month_anomalies(read_table(spark, data_dir, "observations"))
