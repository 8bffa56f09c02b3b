"""Schemas and column orders shared by batch jobs, streams and stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 fields of a raw reading, in message order.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("city", T.StringType()),
    ("country", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("timestamp", T.TimestampType()),
    ("temperature_c", T.DoubleType()),
    ("humidity_pct", T.DoubleType()),
    ("apparent_temperature_c", T.DoubleType()),
    ("precipitation_mm", T.DoubleType()),
    ("wind_speed_kmh", T.DoubleType()),
    ("wind_gusts_kmh", T.DoubleType()),
    ("pressure_hpa", T.DoubleType()),
    ("weather_code", T.IntegerType()),
]
RAW_COLUMNS = [name for name, _ in RAW_FIELDS]
MEASURE_COLUMNS = RAW_COLUMNS[5:]

# The seven columns the enrichment step adds.
DERIVED_COLUMNS = [
    "temperature_f",
    "apparent_temperature_f",
    "wind_speed_mph",
    "wind_gusts_mph",
    "weather_description",
    "alert_level",
    "alert_message",
]

# Stored order of the current-conditions table (one row per city).
CURRENT_COLUMNS = [
    "city",
    "country",
    "latitude",
    "longitude",
    "timestamp",
    "temperature_c",
    "temperature_f",
    "humidity_pct",
    "apparent_temperature_c",
    "apparent_temperature_f",
    "precipitation_mm",
    "wind_speed_kmh",
    "wind_speed_mph",
    "wind_gusts_kmh",
    "wind_gusts_mph",
    "pressure_hpa",
    "weather_code",
    "weather_description",
    "alert_level",
]

# The history log: a row id, then the same columns as the current table.
HISTORY_COLUMNS = ["id"] + CURRENT_COLUMNS

# The alert log.
ALERT_COLUMNS = ["id", "city", "timestamp", "alert_level", "alert_message"]

# JSON schema used to read a message value.  Numbers are read as text first so
# that wrongly typed fields can be told apart from valid ones (see decode).
MESSAGE_JSON_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in RAW_COLUMNS])

READINGS_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), False)] + [T.StructField(n, t) for n, t in RAW_FIELDS]
)

MESSAGES_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Variables requested from the weather API, in request order, and the raw
# reading column each one fills.
API_VARIABLES = [
    "temperature_2m",
    "relative_humidity_2m",
    "apparent_temperature",
    "precipitation",
    "wind_speed_10m",
    "wind_gusts_10m",
    "weather_code",
    "surface_pressure",
]
API_TO_READING = {
    "temperature_2m": "temperature_c",
    "relative_humidity_2m": "humidity_pct",
    "apparent_temperature": "apparent_temperature_c",
    "precipitation": "precipitation_mm",
    "wind_speed_10m": "wind_speed_kmh",
    "wind_gusts_10m": "wind_gusts_kmh",
    "weather_code": "weather_code",
    "surface_pressure": "pressure_hpa",
}
