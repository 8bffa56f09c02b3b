"""Column expressions that enrich a weather reading.

Every function here takes and returns :class:`pyspark.sql.Column` objects and
uses only built-in Spark SQL functions, so the enrichment of a whole table or
stream compiles into one codegen stage with no Python on the executors.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationflow.functions.rounding import format_one_decimal, round_half_even_exact

# WMO weather interpretation codes and their English condition names.
WMO_DESCRIPTIONS: dict[int, str] = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    48: "Depositing rime fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Dense drizzle",
    56: "Light freezing drizzle",
    57: "Dense freezing drizzle",
    61: "Slight rain",
    63: "Moderate rain",
    65: "Heavy rain",
    66: "Light freezing rain",
    67: "Heavy freezing rain",
    71: "Slight snowfall",
    73: "Moderate snowfall",
    75: "Heavy snowfall",
    77: "Snow grains",
    80: "Slight rain showers",
    81: "Moderate rain showers",
    82: "Violent rain showers",
    85: "Slight snow showers",
    86: "Heavy snow showers",
    95: "Thunderstorm",
    96: "Thunderstorm with slight hail",
    99: "Thunderstorm with heavy hail",
}

UNKNOWN_DESCRIPTION = "Unknown"

# Alert thresholds per level: temperature above / below (deg C), wind speed above
# (km/h), precipitation above (mm; None means the level has no rain rule) and the
# weather codes that raise the level on their own.
ALERT_RULES: list[tuple[str, float, float, float, float | None, tuple[int, ...]]] = [
    ("severe", 45.0, -30.0, 100.0, None, (96, 99)),
    ("warning", 40.0, -20.0, 70.0, 10.0, (95,)),
    ("advisory", 35.0, -10.0, 50.0, 5.0, (65, 67, 75, 82, 86)),
]
NORMAL = "normal"
ALERT_LEVELS = ("normal", "advisory", "warning", "severe")

# Thresholds that add a reason to an alert message (the advisory ones).
HEAT_ABOVE_C = 35.0
COLD_BELOW_C = -10.0
WIND_ABOVE_KMH = 50.0
RAIN_ABOVE_MM = 5.0

KMH_TO_MPH = 0.621371


def _finite_or_null(x: Column) -> Column:
    """NaN becomes NULL so that it matches no threshold (NaN > 45 is true in Spark)."""
    x = x.cast("double")
    return F.nanvl(x, F.lit(None).cast("double"))


def to_fahrenheit(celsius: Column) -> Column:
    """``c * 9 / 5 + 32`` in doubles, rounded to one decimal (exact value, ties even)."""
    return round_half_even_exact(celsius * F.lit(9.0) / F.lit(5.0) + F.lit(32.0), 1)


def to_mph(kmh: Column) -> Column:
    """``kmh * 0.621371`` in doubles, rounded to one decimal (exact value, ties even)."""
    return round_half_even_exact(kmh * F.lit(KMH_TO_MPH), 1)


def _description_map() -> Column:
    pairs = chain.from_iterable((F.lit(k), F.lit(v)) for k, v in sorted(WMO_DESCRIPTIONS.items()))
    return F.create_map(*pairs)


def describe_weather(code: Column) -> Column:
    """Condition name of a WMO code; NULL and unlisted codes give ``Unknown``."""
    return F.coalesce(F.try_element_at(_description_map(), code.cast("int")), F.lit(UNKNOWN_DESCRIPTION))


def alert_level(temperature_c: Column, wind_speed_kmh: Column, precipitation_mm: Column,
                weather_code: Column) -> Column:
    """Highest alert tier any condition reaches; NULL and NaN inputs match nothing."""
    t = _finite_or_null(temperature_c)
    w = _finite_or_null(wind_speed_kmh)
    p = _finite_or_null(precipitation_mm)
    code = weather_code.cast("int")
    expr = None
    for level, hot, cold, windy, wet, codes in ALERT_RULES:
        cond = (t > F.lit(hot)) | (t < F.lit(cold)) | (w > F.lit(windy)) | code.isin(*codes)
        if wet is not None:
            cond = cond | (p > F.lit(wet))
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return expr.otherwise(F.lit(NORMAL))


def alert_message(city: Column, level: Column, temperature_c: Column, wind_speed_kmh: Column,
                  precipitation_mm: Column, description: Column) -> Column:
    """Headline ``city: LEVEL - description`` plus the reasons, joined by `` | ``.

    Reasons use the advisory thresholds whatever the level; numbers show one
    decimal.  A NULL city is written ``None``.  ``concat_ws`` skips the NULL
    parts of reasons that do not apply.
    """
    t = _finite_or_null(temperature_c)
    w = _finite_or_null(wind_speed_kmh)
    p = _finite_or_null(precipitation_mm)
    headline = F.concat(F.coalesce(city, F.lit("None")), F.lit(": "), F.upper(level), F.lit(" - "),
                        F.coalesce(description, F.lit("None")))
    temp_part = (F.when(t > F.lit(HEAT_ABOVE_C),
                        F.concat(F.lit("Extreme heat ("), format_one_decimal(t), F.lit("°C)")))
                 .when(t < F.lit(COLD_BELOW_C),
                       F.concat(F.lit("Extreme cold ("), format_one_decimal(t), F.lit("°C)"))))
    wind_part = F.when(w > F.lit(WIND_ABOVE_KMH),
                       F.concat(F.lit("High winds ("), format_one_decimal(w), F.lit(" km/h)")))
    rain_part = F.when(p > F.lit(RAIN_ABOVE_MM),
                       F.concat(F.lit("Heavy precipitation ("), format_one_decimal(p), F.lit(" mm)")))
    return F.concat_ws(" | ", headline, temp_part, wind_part, rain_part)


def alert_colour(level: Column) -> Column:
    """Feed colour of an alert level."""
    return (F.when(level == F.lit("severe"), F.lit("red"))
            .when(level == F.lit("warning"), F.lit("orange"))
            .when(level == F.lit("advisory"), F.lit("blue"))
            .otherwise(F.lit("gray")))


def severity_rank(level: Column) -> Column:
    """0 for severe, 1 warning, 2 advisory, 3 anything else: an ordering key."""
    return (F.when(level == F.lit("severe"), F.lit(0))
            .when(level == F.lit("warning"), F.lit(1))
            .when(level == F.lit("advisory"), F.lit(2))
            .otherwise(F.lit(3)))
