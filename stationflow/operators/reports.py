"""Reports over the current, history and alert tables.

Each function takes the table(s) as DataFrames, so the same report runs on
stored tables, on tables derived from raw readings in one pass, or on a
stream's output.  Orders follow the database the dashboard was written for
(NULL largest, see :mod:`stationflow.operators.ranking`) and always end with
a unique key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.rounding import round_sig15_half_up
from stationflow.functions.weather import NORMAL, alert_colour, severity_rank
from stationflow.operators.ranking import asc_db, desc_db, rank_all, top_k
from stationflow.operators.timeutil import ALLOWED_LOOKBACK_HOURS, retained, within_lookback
from stationflow.schemas import ALERT_COLUMNS, CURRENT_COLUMNS, HISTORY_COLUMNS

CitySelection = Iterable[str] | DataFrame | None


def _not_normal() -> Column:
    return F.col("alert_level") != F.lit(NORMAL)


def select_cities(df: DataFrame, cities: CitySelection) -> DataFrame:
    """Rows whose city is in the selection; an empty or absent selection keeps all.

    A list is matched as exact text with ``isin``; a DataFrame with a ``city``
    column is applied as a semi join, so a large selection never passes
    through the driver.
    """
    if cities is None:
        return df
    if isinstance(cities, DataFrame):
        chosen = cities.select("city").where(F.col("city").isNotNull())
        if chosen.isEmpty():
            return df
        return df.join(chosen, "city", "left_semi")
    names = sorted({c for c in cities if c is not None})
    if not names:
        return df
    return df.where(F.col("city").isin(names))


def _check_hours(hours: int) -> int:
    if hours not in ALLOWED_LOOKBACK_HOURS:
        raise ValueError(f"hours must be one of {ALLOWED_LOOKBACK_HOURS}, got {hours}")
    return hours


# --- current table -----------------------------------------------------------

def current_weather(current: DataFrame) -> DataFrame:
    """Every current row, ordered by city (byte order)."""
    return current.select(*CURRENT_COLUMNS).orderBy("city")


def filter_cities(current: DataFrame, cities: CitySelection = None) -> DataFrame:
    """Current rows of the selected cities (all when the selection is empty)."""
    return select_cities(current.select(*CURRENT_COLUMNS), cities)


# Display labels of the conditions table, metric and imperial.
CONDITIONS_LABELS = [
    ("city", "City", "City"),
    ("country", "Country", "Country"),
    ("weather_description", "Condition", "Condition"),
    ("temperature_c", "Temp (°C)", None),
    ("temperature_f", None, "Temp (°F)"),
    ("apparent_temperature_c", "Feels Like (°C)", None),
    ("apparent_temperature_f", None, "Feels Like (°F)"),
    ("wind_speed_kmh", "Wind (km/h)", None),
    ("wind_speed_mph", None, "Wind (mph)"),
    ("wind_gusts_kmh", "Gusts (km/h)", None),
    ("wind_gusts_mph", None, "Gusts (mph)"),
    ("humidity_pct", "Humidity (%)", "Humidity (%)"),
    ("precipitation_mm", "Precip (mm)", "Precip (mm)"),
    ("pressure_hpa", "Pressure (hPa)", "Pressure (hPa)"),
    ("alert_level", "Alert", "Alert"),
]


def conditions_report(current: DataFrame, use_fahrenheit: bool = False) -> DataFrame:
    """Current rows with display labels in metric or imperial units; absent columns are skipped."""
    cols = []
    for name, metric, imperial in CONDITIONS_LABELS:
        label = imperial if use_fahrenheit else metric
        if label is not None and name in current.columns:
            cols.append(F.col(name).alias(label))
    return current.select(*cols)


def map_points(current: DataFrame, cities: CitySelection = None) -> DataFrame:
    """City coordinates for a map; NULL coordinates are kept."""
    return select_cities(current, cities).select("city", "latitude", "longitude")


def city_comparison(current: DataFrame, use_fahrenheit: bool = False,
                    cities: CitySelection = None) -> DataFrame:
    """Temperature and humidity per city in long form (two rows per city)."""
    temp = "temperature_f" if use_fahrenheit else "temperature_c"
    rows = select_cities(current, cities).select("city", temp, "humidity_pct")
    return rows.unpivot("city", [temp, "humidity_pct"], "metric", "value")


def compare_cities(current: DataFrame, cities: CitySelection) -> DataFrame:
    """Celsius and Fahrenheit temperature of the listed cities that have a current row."""
    if cities is not None and not isinstance(cities, DataFrame):
        cities = [c for c in cities if c is not None]
    if cities is None or isinstance(cities, list) and not cities or isinstance(cities, DataFrame) and cities.isEmpty():
        return current.select("city", "temperature_c", "temperature_f").limit(0)
    return select_cities(current, cities).select("city", "temperature_c", "temperature_f")


def alerting_cities(current: DataFrame) -> DataFrame:
    """Cities whose current level is not normal, with level and condition."""
    return current.where(_not_normal()).select("city", "alert_level", "weather_description")


def city_lookup(current: DataFrame, city: str) -> DataFrame:
    """The chosen measures of one city's current row (zero or one row)."""
    return current.where(F.col("city") == F.lit(city)).select(
        "city", "temperature_c", "temperature_f", "humidity_pct", "wind_speed_kmh", "wind_gusts_kmh",
        "pressure_hpa")


def available_cities(current: DataFrame) -> DataFrame:
    """Sorted city names with their 1-based position."""
    return rank_all(current.select("city"), [F.col("city").asc()], "position").select("position", "city")


def temperature_ranking(current: DataFrame) -> DataFrame:
    """Every current city by rising temperature; NaN then NULL last, ties by city."""
    order = [asc_db("temperature_c"), F.col("city").asc()]
    ranked = rank_all(current.select("city", "temperature_c", "alert_level"), order)
    return ranked.select("rank", "city", "temperature_c", "alert_level")


def _ranked_measure(current: DataFrame, measure: str, extra: str, n: int, descending: bool) -> DataFrame:
    order = [desc_db(measure) if descending else asc_db(measure), F.col("city").asc()]
    return top_k(current.select("city", measure, extra), order, n).select("rank", "city", measure, extra)


def hottest_cities(current: DataFrame, n: int = 5) -> DataFrame:
    return _ranked_measure(current, "temperature_c", "weather_description", n, True)


def coldest_cities(current: DataFrame, n: int = 5) -> DataFrame:
    return _ranked_measure(current, "temperature_c", "weather_description", n, False)


def most_humid_cities(current: DataFrame, n: int = 5) -> DataFrame:
    return _ranked_measure(current, "humidity_pct", "weather_description", n, True)


def wettest_cities(current: DataFrame, n: int = 5) -> DataFrame:
    """Cities with some precipitation (NaN counts as some), most first."""
    wet = current.where(F.col("precipitation_mm") > F.lit(0.0))
    return _ranked_measure(wet, "precipitation_mm", "weather_description", n, True)


def windiest_cities(current: DataFrame, n: int = 5) -> DataFrame:
    """By sustained wind speed, gusts shown alongside."""
    return _ranked_measure(current, "wind_speed_kmh", "wind_gusts_kmh", n, True)


def hottest_city(current: DataFrame) -> DataFrame:
    return hottest_cities(current, 1).select("city", "temperature_c")


def coldest_city(current: DataFrame) -> DataFrame:
    return coldest_cities(current, 1).select("city", "temperature_c")


def top_alerts(current: DataFrame, n: int = 10) -> DataFrame:
    """Alerting cities by level *text* descending (warning, severe, advisory)."""
    order = [F.col("alert_level").desc(), F.col("city").asc()]
    rows = current.where(_not_normal()).select("city", "alert_level", "weather_description")
    return top_k(rows, order, n).select("rank", "city", "alert_level", "weather_description")


def top_alerts_by_severity(current: DataFrame, n: int = 10) -> DataFrame:
    """Alerting cities by severity: severe, warning, advisory; ties by city."""
    order = [severity_rank(F.col("alert_level")).asc(), F.col("city").asc()]
    rows = current.where(_not_normal()).select("city", "alert_level", "weather_description")
    return top_k(rows, order, n).select("rank", "city", "alert_level", "weather_description")


# --- aggregates --------------------------------------------------------------

def city_count(current: DataFrame) -> DataFrame:
    return current.agg(F.count(F.lit(1)).alias("n"))


def normal_city_count(current: DataFrame) -> DataFrame:
    return current.agg(F.count_if(F.col("alert_level") == F.lit(NORMAL)).alias("nb_villes"))


def summary_stats(current: DataFrame) -> DataFrame:
    """Notebook summary: maximum wind; the alert sum is NULL on an empty table."""
    r = round_sig15_half_up
    return current.agg(
        F.count(F.lit(1)).alias("nb_villes"),
        r(F.avg("temperature_c")).alias("temp_moy_c"),
        r(F.min("temperature_c")).alias("temp_min_c"),
        r(F.max("temperature_c")).alias("temp_max_c"),
        r(F.avg("humidity_pct")).alias("humidite_moy"),
        r(F.max("wind_speed_kmh")).alias("vent_max_kmh"),
        F.sum(F.when(_not_normal(), F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("alertes"),
    )


def global_stats(current: DataFrame) -> DataFrame:
    """Assistant summary: average wind; the alert count is 0 on an empty table."""
    r = round_sig15_half_up
    return current.agg(
        F.count(F.lit(1)).alias("nb_villes"),
        r(F.avg("temperature_c")).alias("temp_moyenne"),
        r(F.min("temperature_c")).alias("temp_min"),
        r(F.max("temperature_c")).alias("temp_max"),
        r(F.avg("humidity_pct")).alias("humidite_moyenne"),
        r(F.avg("wind_speed_kmh")).alias("vent_moyen"),
        F.count_if(_not_normal()).alias("nb_alertes"),
    )


def history_count(history: DataFrame, as_of) -> DataFrame:
    """Rows a 24 h retention at ``as_of`` keeps (NULL timestamps and newer rows count)."""
    return history.where(retained(F.col("timestamp"), as_of)).agg(F.count(F.lit(1)).alias("n"))


def dashboard_kpis(current: DataFrame, history: DataFrame, as_of) -> DataFrame:
    """Headline figures; no row at all when there are no current rows."""
    r = round_sig15_half_up
    figures = current.agg(
        F.count(F.lit(1)).alias("city_count"),
        r(F.avg("temperature_c")).alias("avg_temp_c"),
        r(F.avg("temperature_f")).alias("avg_temp_f"),
        r(F.max("wind_speed_kmh")).alias("max_wind_kmh"),
        r(F.max("wind_speed_mph")).alias("max_wind_mph"),
        F.count_if(_not_normal()).alias("active_alerts"),
    )
    points = history_count(history, as_of).scalar()
    return figures.withColumn("data_points", points).where(F.col("city_count") > F.lit(0))


def kpi_cards(kpis: DataFrame, use_fahrenheit: bool = False) -> DataFrame:
    """Five labelled cards from the dashboard figures, in display order.

    With no current rows the figures table is empty; counts then show 0 and
    the averages NULL.
    """
    temp, temp_unit = ("avg_temp_f", "°F") if use_fahrenheit else ("avg_temp_c", "°C")
    wind, wind_unit = ("max_wind_mph", "mph") if use_fahrenheit else ("max_wind_kmh", "km/h")
    def card(position: int, metric: str, value: Column, unit: str) -> Column:
        return F.struct(F.lit(position).alias("position"), F.lit(metric).alias("metric"),
                        value.cast("double").alias("value"), F.lit(unit).alias("unit"))

    def count_or_zero(name: str) -> Column:
        return F.coalesce(F.col(name).cast("double"), F.lit(0.0))

    cards = F.array(
        card(1, "Cities Tracked", count_or_zero("city_count"), ""),
        card(2, "Avg Temperature", F.col(temp), temp_unit),
        card(3, "Max Wind Speed", F.col(wind), wind_unit),
        card(4, "Active Alerts", count_or_zero("active_alerts"), ""),
        card(5, "Data Points", count_or_zero("data_points"), ""),
    )
    # A global aggregate has exactly one row, also over an empty input.
    figures = kpis.agg(*[F.max(c).alias(c) for c in kpis.columns])
    return figures.select(F.inline(cards))


# --- history and alert logs --------------------------------------------------

def weather_history(history: DataFrame, as_of, hours: int = 6, cities: CitySelection = None) -> DataFrame:
    """History rows of the last ``hours`` before ``as_of``, oldest first."""
    rows = history.where(within_lookback(F.col("timestamp"), as_of, _check_hours(hours)))
    return select_cities(rows.select(*HISTORY_COLUMNS), cities).orderBy("timestamp", "id")


def temperature_series(history: DataFrame, as_of, hours: int = 6, cities: CitySelection = None,
                       use_fahrenheit: bool = False) -> DataFrame:
    temp = "temperature_f" if use_fahrenheit else "temperature_c"
    rows = weather_history(history, as_of, hours, cities)
    return rows.select("id", "timestamp", "city", F.col(temp).alias("temperature"))


def wind_series(history: DataFrame, as_of, hours: int = 6, cities: CitySelection = None,
                use_fahrenheit: bool = False) -> DataFrame:
    wind = "wind_speed_mph" if use_fahrenheit else "wind_speed_kmh"
    rows = weather_history(history, as_of, hours, cities)
    return rows.select("id", "timestamp", "city", F.col(wind).alias("wind"))


def recent_alerts(alerts: DataFrame, as_of, hours: int = 6) -> DataFrame:
    """Alert log of the last ``hours`` (6 on the dashboard), newest first."""
    rows = alerts.where(within_lookback(F.col("timestamp"), as_of, hours)).select(*ALERT_COLUMNS)
    return rows.orderBy(F.col("timestamp").desc(), F.col("id").desc())


def alert_feed(alerts: DataFrame, as_of) -> DataFrame:
    """Recent alerts as feed items with an upper-case level and a colour."""
    return recent_alerts(alerts, as_of).select(
        "id", F.upper("alert_level").alias("level"), "city", "timestamp", "alert_message",
        alert_colour(F.col("alert_level")).alias("colour"))


def latest_history(history: DataFrame, as_of, n: int = 20) -> DataFrame:
    """Newest ``n`` history rows of the last 6 hours across all cities."""
    rows = history.where(within_lookback(F.col("timestamp"), as_of, 6)).select(
        "id", "city", "temperature_c", "humidity_pct", "timestamp")
    return top_k(rows, [F.col("timestamp").desc(), F.col("id").desc()], n).select(
        "rank", "id", "city", "temperature_c", "humidity_pct", "timestamp")


def history_preview(history: DataFrame, as_of, n: int = 10) -> DataFrame:
    """Oldest ``n`` rows of the last 6 hours."""
    rows = history.where(within_lookback(F.col("timestamp"), as_of, 6)).select(
        "id", "city", "temperature_c", "humidity_pct", "wind_speed_kmh", "alert_level", "timestamp")
    return top_k(rows, [F.col("timestamp").asc(), F.col("id").asc()], n).select(
        "rank", "id", "city", "temperature_c", "humidity_pct", "wind_speed_kmh", "alert_level", "timestamp")


def latest_alerts(alerts: DataFrame, as_of, n: int = 50) -> DataFrame:
    """Newest ``n`` retained alerts, NULL timestamps first, no further time filter."""
    rows = alerts.where(retained(F.col("timestamp"), as_of)).select(
        "id", "city", "alert_level", "alert_message", "timestamp")
    return top_k(rows, [F.col("timestamp").desc_nulls_first(), F.col("id").desc()], n).select(
        "rank", "id", "city", "alert_level", "alert_message", "timestamp")
