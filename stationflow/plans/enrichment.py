"""Per-reading enrichment jobs over a folder's ``readings`` table.

Each is one projection of the whole table: no shuffle, pushed-down column
pruning, and native expressions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions import weather as W
from stationflow.functions.rounding import round_sig15_half_up
from stationflow.operators.enrich import enrich
from stationflow.schemas import DERIVED_COLUMNS, RAW_COLUMNS
from stationflow.sources.catalog import read_table


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 13 raw fields of every reading plus the seven derived columns."""
    return enrich(_readings(spark, data_dir)).select("id", *RAW_COLUMNS, *DERIVED_COLUMNS)


def to_fahrenheit(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _readings(spark, data_dir)
    return r.select("id", W.to_fahrenheit(F.col("temperature_c")).alias("temperature_f"),
                    W.to_fahrenheit(F.col("apparent_temperature_c")).alias("apparent_temperature_f"))


def to_mph(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _readings(spark, data_dir)
    return r.select("id", W.to_mph(F.col("wind_speed_kmh")).alias("wind_speed_mph"),
                    W.to_mph(F.col("wind_gusts_kmh")).alias("wind_gusts_mph"))


def describe_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _readings(spark, data_dir)
    return r.select("id", "weather_code", W.describe_weather(F.col("weather_code")).alias("weather_description"))


def alert_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _readings(spark, data_dir)
    level = W.alert_level(F.col("temperature_c"), F.col("wind_speed_kmh"), F.col("precipitation_mm"),
                          F.col("weather_code"))
    return r.select("id", level.alias("alert_level"))


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich(_readings(spark, data_dir)).select("id", "alert_level", "alert_message")


def round_numeric(spark: SparkSession, data_dir: str, digits: int = 1) -> DataFrame:
    """Temperatures rounded as database reports do (15 significant digits, half up)."""
    r = _readings(spark, data_dir)
    return r.select("id", "temperature_c", round_sig15_half_up(F.col("temperature_c"), digits).alias("rounded"))
