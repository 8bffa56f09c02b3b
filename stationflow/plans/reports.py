"""Report jobs over a folder of raw readings.

Every job here takes ``(spark, data_dir)`` plus keyword parameters, reads the
``readings`` table of that folder and derives the current, history and alert
tables on the fly (current: last arrival per city; history: every reading
with a city; alerts: history rows that are not normal).  Jobs over stored
tables use the same operators on :class:`stationflow.tables.WeatherStore`.

``as_of`` defaults to the end of the day (UTC midnight) of the newest reading
in the folder, so that reports describe the data's last day rather than the
wall clock's.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators import reports as R
from stationflow.operators.current import current_rows
from stationflow.operators.enrich import enrich
from stationflow.operators.ranking import rank_all
from stationflow.operators.timeutil import end_of_day
from stationflow.schemas import ALERT_COLUMNS, HISTORY_COLUMNS
from stationflow.sources.catalog import newest_timestamp, read_table


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current conditions derived from the readings (one row per city)."""
    return current_rows(readings(spark, data_dir))


def history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with a non-NULL city, enriched, with ``id`` kept."""
    rows = readings(spark, data_dir).where(F.col("city").isNotNull())
    return enrich(rows).select(*HISTORY_COLUMNS)


def alerts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows whose level is not normal, with their messages."""
    rows = readings(spark, data_dir).where(F.col("city").isNotNull())
    enriched = enrich(rows)
    return enriched.where(F.col("alert_level") != F.lit("normal")).select(*ALERT_COLUMNS)


def default_as_of(spark: SparkSession, data_dir: str, as_of=None):
    """``as_of`` if given, else the end of the day (UTC) of the newest reading."""
    if as_of is not None:
        return as_of
    newest = newest_timestamp(readings(spark, data_dir))
    return None if newest is None else end_of_day(newest)


# --- current-table reports ---------------------------------------------------

def current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.current_weather(current_table(spark, data_dir))


def filter_cities(spark: SparkSession, data_dir: str, cities: Iterable[str] | None = None) -> DataFrame:
    return R.filter_cities(current_table(spark, data_dir), cities)


def map_points(spark: SparkSession, data_dir: str, cities: Iterable[str] | None = None) -> DataFrame:
    return R.map_points(current_table(spark, data_dir), cities)


def city_comparison(spark: SparkSession, data_dir: str, use_fahrenheit: bool = False,
                    cities: Iterable[str] | None = None) -> DataFrame:
    return R.city_comparison(current_table(spark, data_dir), use_fahrenheit, cities)


def compare_cities(spark: SparkSession, data_dir: str, cities: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Compares the listed cities; without a list, every city that has a station."""
    if cities is None:
        cities = read_table(spark, data_dir, "stations").select("city")
    return R.compare_cities(current_table(spark, data_dir), cities)


def alerting_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.alerting_cities(current_table(spark, data_dir))


def city_lookup(spark: SparkSession, data_dir: str, city: str | None = None) -> DataFrame:
    """One city's measures; without a name, the station first in catalog order."""
    if city is None:
        first = read_table(spark, data_dir, "stations").orderBy("station_ord").select("city").first()
        city = None if first is None else first["city"]
    return R.city_lookup(current_table(spark, data_dir), city)


def available_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.available_cities(current_table(spark, data_dir))


def conditions_report(spark: SparkSession, data_dir: str, use_fahrenheit: bool = False,
                      cities: Iterable[str] | None = None) -> DataFrame:
    """The dashboard's conditions table: current rows under display labels, metric or imperial."""
    return R.conditions_report(R.filter_cities(current_table(spark, data_dir), cities), use_fahrenheit)


def temperature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.temperature_ranking(current_table(spark, data_dir))


def hottest_cities(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return R.hottest_cities(current_table(spark, data_dir), n)


def coldest_cities(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return R.coldest_cities(current_table(spark, data_dir), n)


def most_humid_cities(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return R.most_humid_cities(current_table(spark, data_dir), n)


def wettest_cities(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return R.wettest_cities(current_table(spark, data_dir), n)


def windiest_cities(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return R.windiest_cities(current_table(spark, data_dir), n)


def hottest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hottest_city(current_table(spark, data_dir))


def coldest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.coldest_city(current_table(spark, data_dir))


def top_alerts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return R.top_alerts(current_table(spark, data_dir), n)


def top_alerts_by_severity(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return R.top_alerts_by_severity(current_table(spark, data_dir), n)


def city_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.city_count(current_table(spark, data_dir))


def normal_city_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.normal_city_count(current_table(spark, data_dir))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.summary_stats(current_table(spark, data_dir))


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.global_stats(current_table(spark, data_dir))


# --- reports that also read the logs ------------------------------------------

def history_count(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return R.history_count(history_table(spark, data_dir), default_as_of(spark, data_dir, as_of))


def dashboard_kpis(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    as_of = default_as_of(spark, data_dir, as_of)
    return R.dashboard_kpis(current_table(spark, data_dir), history_table(spark, data_dir), as_of)


def kpi_cards(spark: SparkSession, data_dir: str, as_of=None, use_fahrenheit: bool = False) -> DataFrame:
    return R.kpi_cards(dashboard_kpis(spark, data_dir, as_of), use_fahrenheit)


def weather_history(spark: SparkSession, data_dir: str, as_of=None, hours: int = 6,
                    cities: Iterable[str] | None = None) -> DataFrame:
    as_of = default_as_of(spark, data_dir, as_of)
    return R.weather_history(history_table(spark, data_dir), as_of, hours, cities)


def temperature_series(spark: SparkSession, data_dir: str, as_of=None, hours: int = 6,
                       cities: Iterable[str] | None = None, use_fahrenheit: bool = False) -> DataFrame:
    as_of = default_as_of(spark, data_dir, as_of)
    return R.temperature_series(history_table(spark, data_dir), as_of, hours, cities, use_fahrenheit)


def wind_series(spark: SparkSession, data_dir: str, as_of=None, hours: int = 6,
                cities: Iterable[str] | None = None, use_fahrenheit: bool = False) -> DataFrame:
    as_of = default_as_of(spark, data_dir, as_of)
    return R.wind_series(history_table(spark, data_dir), as_of, hours, cities, use_fahrenheit)


def recent_alerts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    as_of = default_as_of(spark, data_dir, as_of)
    return R.recent_alerts(alerts_table(spark, data_dir), as_of)


def alert_feed(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    as_of = default_as_of(spark, data_dir, as_of)
    return R.alert_feed(alerts_table(spark, data_dir), as_of)


def latest_history(spark: SparkSession, data_dir: str, as_of=None, n: int = 20) -> DataFrame:
    as_of = default_as_of(spark, data_dir, as_of)
    return R.latest_history(history_table(spark, data_dir), as_of, n)


def history_preview(spark: SparkSession, data_dir: str, as_of=None, n: int = 10) -> DataFrame:
    as_of = default_as_of(spark, data_dir, as_of)
    return R.history_preview(history_table(spark, data_dir), as_of, n)


def latest_alerts(spark: SparkSession, data_dir: str, as_of=None, n: int = 50) -> DataFrame:
    as_of = default_as_of(spark, data_dir, as_of)
    return R.latest_alerts(alerts_table(spark, data_dir), as_of, n)


def dashboard_refresh(spark: SparkSession, data_dir: str, as_of=None, hours: int = 6,
                      cities: Iterable[str] | None = None, use_fahrenheit: bool = False) -> DataFrame:
    """One dashboard refresh for the chosen controls, as one payload table.

    Rows are ``panel`` (``current``, ``temperature_series``, ``wind_series``,
    ``alerts``, ``kpis``), ``position`` within the panel (display order) and
    ``item`` (the row as JSON).  The KPI cards ignore the city selection, the
    alert feed always covers 6 hours; the other panels follow the controls.
    """
    as_of = default_as_of(spark, data_dir, as_of)
    current = current_table(spark, data_dir)
    history = history_table(spark, data_dir)
    alerts = alerts_table(spark, data_dir)
    opts = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}

    def panel(name: str, df: DataFrame, order: list) -> DataFrame:
        ranked = rank_all(df, order, "position")
        item = F.to_json(F.struct(*[F.col(c) for c in df.columns]), opts)
        return ranked.select(F.lit(name).alias("panel"), "position", item.alias("item"))

    shown = R.filter_cities(current, cities)
    parts = [
        panel("current", R.conditions_report(shown, use_fahrenheit), [F.col("City").asc()]),
        panel("temperature_series", R.temperature_series(history, as_of, hours, cities, use_fahrenheit),
              [F.col("timestamp").asc(), F.col("id").asc()]),
        panel("wind_series", R.wind_series(history, as_of, hours, cities, use_fahrenheit),
              [F.col("timestamp").asc(), F.col("id").asc()]),
        panel("alerts", R.alert_feed(alerts, as_of), [F.col("timestamp").desc(), F.col("id").desc()]),
        panel("kpis", R.kpi_cards(R.dashboard_kpis(current, history, as_of), use_fahrenheit),
              [F.col("position").asc()]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
