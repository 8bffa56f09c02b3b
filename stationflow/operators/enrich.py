"""Enrichment: unit conversions, condition text, alert level and alert message.

One projection, shared by batch jobs and streams.  It adds seven columns to a
DataFrame that carries the 13 raw-reading columns and keeps every other
column (``id``, ``seq``, ...) unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions import weather as W
from stationflow.schemas import DERIVED_COLUMNS


def enrich(df: DataFrame) -> DataFrame:
    """Add the seven derived columns to every row of ``df``."""
    c = F.col
    out = df.withColumns({
        "temperature_f": W.to_fahrenheit(c("temperature_c")),
        "apparent_temperature_f": W.to_fahrenheit(c("apparent_temperature_c")),
        "wind_speed_mph": W.to_mph(c("wind_speed_kmh")),
        "wind_gusts_mph": W.to_mph(c("wind_gusts_kmh")),
        "weather_description": W.describe_weather(c("weather_code")),
        "alert_level": W.alert_level(c("temperature_c"), c("wind_speed_kmh"), c("precipitation_mm"),
                                     c("weather_code")),
    })
    return out.withColumn(
        "alert_message",
        W.alert_message(c("city"), c("alert_level"), c("temperature_c"), c("wind_speed_kmh"),
                        c("precipitation_mm"), c("weather_description")),
    )


def with_alert_level(df: DataFrame) -> DataFrame:
    """Add only ``alert_level``; cheaper than :func:`enrich` when nothing else is needed."""
    c = F.col
    return df.withColumn("alert_level", W.alert_level(c("temperature_c"), c("wind_speed_kmh"),
                                                      c("precipitation_mm"), c("weather_code")))


def drop_derived(df: DataFrame) -> DataFrame:
    """Remove the derived columns again, e.g. before re-enriching."""
    return df.drop(*[x for x in DERIVED_COLUMNS if x in df.columns])
