"""Reference SQL (DuckDB dialect) for the report and enrichment jobs.

Each constant states in plain SQL what the matching job in
:mod:`stationflow.plans.reports` or :mod:`stationflow.plans.enrichment`
returns, over views named after the input tables.  The tests run both and
compare.  Timestamps are returned as naive UTC values.
"""

from __future__ import annotations

# Python-style rounding to one decimal: printf rounds the exact binary value, ties to even.
_PR1 = "CAST(printf('%.1f', {x}) AS DOUBLE)"
# Database-report rounding: 15 significant digits, then half away from zero.
_SIG15 = "CAST(round(CAST(printf('%.15g', {x}) AS DECIMAL(38,18)), {d}) AS DOUBLE)"


def _pr1(x: str) -> str:
    return _PR1.format(x=x)


def _sig15(x: str, d: int = 1) -> str:
    return (f"(CASE WHEN isnan({x}) OR isinf({x}) THEN {x} ELSE " + _SIG15.format(x=x, d=d) + " END)")


_DESCRIPTION = """CASE weather_code
      WHEN 0 THEN 'Clear sky' WHEN 1 THEN 'Mainly clear' WHEN 2 THEN 'Partly cloudy' WHEN 3 THEN 'Overcast'
      WHEN 45 THEN 'Fog' WHEN 48 THEN 'Depositing rime fog' WHEN 51 THEN 'Light drizzle'
      WHEN 53 THEN 'Moderate drizzle' WHEN 55 THEN 'Dense drizzle' WHEN 56 THEN 'Light freezing drizzle'
      WHEN 57 THEN 'Dense freezing drizzle' WHEN 61 THEN 'Slight rain' WHEN 63 THEN 'Moderate rain'
      WHEN 65 THEN 'Heavy rain' WHEN 66 THEN 'Light freezing rain' WHEN 67 THEN 'Heavy freezing rain'
      WHEN 71 THEN 'Slight snowfall' WHEN 73 THEN 'Moderate snowfall' WHEN 75 THEN 'Heavy snowfall'
      WHEN 77 THEN 'Snow grains' WHEN 80 THEN 'Slight rain showers' WHEN 81 THEN 'Moderate rain showers'
      WHEN 82 THEN 'Violent rain showers' WHEN 85 THEN 'Slight snow showers' WHEN 86 THEN 'Heavy snow showers'
      WHEN 95 THEN 'Thunderstorm' WHEN 96 THEN 'Thunderstorm with slight hail'
      WHEN 99 THEN 'Thunderstorm with heavy hail' ELSE 'Unknown' END"""

_LEVEL = """CASE
      WHEN t_ > 45 OR t_ < -30 OR w_ > 100 OR weather_code IN (96, 99) THEN 'severe'
      WHEN t_ > 40 OR t_ < -20 OR w_ > 70 OR p_ > 10 OR weather_code = 95 THEN 'warning'
      WHEN t_ > 35 OR t_ < -10 OR w_ > 50 OR p_ > 5 OR weather_code IN (65, 67, 75, 82, 86) THEN 'advisory'
      ELSE 'normal' END"""

# CTE chain: ``enriched`` holds every reading with the seven derived columns and
# ``cur`` the last-arrived enriched row of every non-NULL city.
ENRICHED_CTE = f"""
base AS (
  SELECT id, city, country, latitude, longitude, timezone('UTC', "timestamp") AS "timestamp",
         temperature_c, humidity_pct, apparent_temperature_c, precipitation_mm, wind_speed_kmh,
         wind_gusts_kmh, pressure_hpa, weather_code,
         CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS t_,
         CASE WHEN isnan(wind_speed_kmh) THEN NULL ELSE wind_speed_kmh END AS w_,
         CASE WHEN isnan(precipitation_mm) THEN NULL ELSE precipitation_mm END AS p_
  FROM readings
),
leveled AS (
  SELECT *, {_pr1('temperature_c * 9 / 5 + 32')} AS temperature_f,
         {_pr1('apparent_temperature_c * 9 / 5 + 32')} AS apparent_temperature_f,
         {_pr1('wind_speed_kmh * 0.621371')} AS wind_speed_mph,
         {_pr1('wind_gusts_kmh * 0.621371')} AS wind_gusts_mph,
         {_DESCRIPTION} AS weather_description,
         {_LEVEL} AS alert_level
  FROM base
),
enriched AS (
  SELECT *, concat_ws(' | ',
      coalesce(city, 'None') || ': ' || upper(alert_level) || ' - ' || weather_description,
      CASE WHEN t_ > 35 THEN 'Extreme heat (' || printf('%.1f', t_) || '°C)'
           WHEN t_ < -10 THEN 'Extreme cold (' || printf('%.1f', t_) || '°C)' END,
      CASE WHEN w_ > 50 THEN 'High winds (' || printf('%.1f', w_) || ' km/h)' END,
      CASE WHEN p_ > 5 THEN 'Heavy precipitation (' || printf('%.1f', p_) || ' mm)' END) AS alert_message
  FROM leveled
),
history AS (SELECT * FROM enriched WHERE city IS NOT NULL),
alerts AS (SELECT * FROM history WHERE alert_level <> 'normal'),
cur AS (
  SELECT * FROM history QUALIFY row_number() OVER (PARTITION BY city ORDER BY id DESC) = 1
),
newest AS (SELECT max(timezone('UTC', "timestamp")) AS m FROM readings),
as_of AS (SELECT CASE WHEN date_trunc('day', m) = m THEN m ELSE date_trunc('day', m) + INTERVAL 1 DAY END AS v
          FROM newest)
"""

CURRENT_COLS = ("city, country, latitude, longitude, \"timestamp\", temperature_c, temperature_f, humidity_pct, "
                "apparent_temperature_c, apparent_temperature_f, precipitation_mm, wind_speed_kmh, wind_speed_mph, "
                "wind_gusts_kmh, wind_gusts_mph, pressure_hpa, weather_code, weather_description, alert_level")
RAW_COLS = ("city, country, latitude, longitude, \"timestamp\", temperature_c, humidity_pct, apparent_temperature_c, "
            "precipitation_mm, wind_speed_kmh, wind_gusts_kmh, pressure_hpa, weather_code")


def _with(body: str) -> str:
    return "WITH " + ENRICHED_CTE.strip() + "\n" + body.strip()


def _lookback(hours: int) -> str:
    return f"\"timestamp\" >= (SELECT v FROM as_of) - INTERVAL {hours} HOUR"


_RETAINED = "(\"timestamp\" IS NULL OR \"timestamp\" >= (SELECT v FROM as_of) - INTERVAL 24 HOUR)"

ENRICH_READINGS_SQL = _with(f"""
SELECT id, {RAW_COLS}, temperature_f, apparent_temperature_f, wind_speed_mph, wind_gusts_mph,
       weather_description, alert_level, alert_message FROM enriched ORDER BY id""")
TO_FAHRENHEIT_SQL = _with("SELECT id, temperature_f, apparent_temperature_f FROM enriched ORDER BY id")
TO_MPH_SQL = _with("SELECT id, wind_speed_mph, wind_gusts_mph FROM enriched ORDER BY id")
DESCRIBE_WEATHER_SQL = _with("SELECT id, weather_code, weather_description FROM enriched ORDER BY id")
ALERT_LEVELS_SQL = _with("SELECT id, alert_level FROM enriched ORDER BY id")
ALERT_MESSAGES_SQL = _with("SELECT id, alert_level, alert_message FROM enriched ORDER BY id")
ROUND_NUMERIC_SQL = ("SELECT id, temperature_c, " + _sig15("temperature_c") + " AS rounded FROM readings ORDER BY id")

CURRENT_WEATHER_SQL = _with(f"SELECT {CURRENT_COLS} FROM cur ORDER BY city")
FILTER_CITIES_SQL = _with(f"SELECT {CURRENT_COLS} FROM cur")
MAP_POINTS_SQL = _with("SELECT city, latitude, longitude FROM cur")
CITY_COMPARISON_SQL = _with("""
SELECT city, 'temperature_c' AS metric, temperature_c AS value FROM cur
UNION ALL SELECT city, 'humidity_pct', humidity_pct FROM cur""")
COMPARE_CITIES_SQL = _with("""
SELECT city, temperature_c, temperature_f FROM cur WHERE city IN (SELECT city FROM stations)""")
ALERTING_CITIES_SQL = _with("SELECT city, alert_level, weather_description FROM cur WHERE alert_level <> 'normal'")
CITY_LOOKUP_SQL = _with("""
SELECT city, temperature_c, temperature_f, humidity_pct, wind_speed_kmh, wind_gusts_kmh, pressure_hpa FROM cur
WHERE city = (SELECT city FROM stations ORDER BY station_ord LIMIT 1)""")
AVAILABLE_CITIES_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY city) AS INTEGER) AS position, city FROM cur ORDER BY position""")
CONDITIONS_REPORT_SQL = _with("""
SELECT city AS "City", country AS "Country", weather_description AS "Condition", temperature_c AS "Temp (°C)",
       apparent_temperature_c AS "Feels Like (°C)", wind_speed_kmh AS "Wind (km/h)", wind_gusts_kmh AS "Gusts (km/h)",
       humidity_pct AS "Humidity (%)", precipitation_mm AS "Precip (mm)", pressure_hpa AS "Pressure (hPa)",
       alert_level AS "Alert"
FROM cur ORDER BY city""")
TEMPERATURE_RANKING_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY temperature_c ASC NULLS LAST, city) AS INTEGER) AS rank,
       city, temperature_c, alert_level FROM cur ORDER BY rank""")


def _top(measure: str, extra: str, direction: str, n: int, where: str = "TRUE") -> str:
    nulls = "NULLS FIRST" if direction == "DESC" else "NULLS LAST"
    return _with(f"""
SELECT CAST(row_number() OVER (ORDER BY {measure} {direction} {nulls}, city) AS INTEGER) AS rank,
       city, {measure}, {extra} FROM cur WHERE {where}
ORDER BY rank LIMIT {n}""")


HOTTEST_CITIES_SQL = _top("temperature_c", "weather_description", "DESC", 5)
COLDEST_CITIES_SQL = _top("temperature_c", "weather_description", "ASC", 5)
MOST_HUMID_CITIES_SQL = _top("humidity_pct", "weather_description", "DESC", 5)
WETTEST_CITIES_SQL = _top("precipitation_mm", "weather_description", "DESC", 5, "precipitation_mm > 0")
WINDIEST_CITIES_SQL = _top("wind_speed_kmh", "wind_gusts_kmh", "DESC", 5)
HOTTEST_CITY_SQL = _with("""
SELECT city, temperature_c FROM cur ORDER BY temperature_c DESC NULLS FIRST, city LIMIT 1""")
COLDEST_CITY_SQL = _with("""
SELECT city, temperature_c FROM cur ORDER BY temperature_c ASC NULLS LAST, city LIMIT 1""")
TOP_ALERTS_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY alert_level DESC, city) AS INTEGER) AS rank,
       city, alert_level, weather_description FROM cur WHERE alert_level <> 'normal' ORDER BY rank LIMIT 10""")
TOP_ALERTS_BY_SEVERITY_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY CASE alert_level WHEN 'severe' THEN 0 WHEN 'warning' THEN 1
                                          WHEN 'advisory' THEN 2 ELSE 3 END, city) AS INTEGER) AS rank,
       city, alert_level, weather_description FROM cur WHERE alert_level <> 'normal' ORDER BY rank LIMIT 10""")

CITY_COUNT_SQL = _with("SELECT count(*) AS n FROM cur")
NORMAL_CITY_COUNT_SQL = _with("SELECT count(*) FILTER (WHERE alert_level = 'normal') AS nb_villes FROM cur")
SUMMARY_STATS_SQL = _with(f"""
SELECT count(*) AS nb_villes, {_sig15('avg(temperature_c)')} AS temp_moy_c,
       {_sig15('min(temperature_c)')} AS temp_min_c, {_sig15('max(temperature_c)')} AS temp_max_c,
       {_sig15('avg(humidity_pct)')} AS humidite_moy, {_sig15('max(wind_speed_kmh)')} AS vent_max_kmh,
       CAST(sum(CASE WHEN alert_level <> 'normal' THEN 1 ELSE 0 END) AS BIGINT) AS alertes
FROM cur""")
GLOBAL_STATS_SQL = _with(f"""
SELECT count(*) AS nb_villes, {_sig15('avg(temperature_c)')} AS temp_moyenne,
       {_sig15('min(temperature_c)')} AS temp_min, {_sig15('max(temperature_c)')} AS temp_max,
       {_sig15('avg(humidity_pct)')} AS humidite_moyenne, {_sig15('avg(wind_speed_kmh)')} AS vent_moyen,
       count(*) FILTER (WHERE alert_level <> 'normal') AS nb_alertes
FROM cur""")
HISTORY_COUNT_SQL = _with(f"SELECT count(*) AS n FROM history WHERE {_RETAINED}")
DASHBOARD_KPIS_SQL = _with(f"""
SELECT * FROM (
  SELECT count(*) AS city_count, {_sig15('avg(temperature_c)')} AS avg_temp_c,
         {_sig15('avg(temperature_f)')} AS avg_temp_f, {_sig15('max(wind_speed_kmh)')} AS max_wind_kmh,
         {_sig15('max(wind_speed_mph)')} AS max_wind_mph,
         count(*) FILTER (WHERE alert_level <> 'normal') AS active_alerts,
         (SELECT count(*) FROM history WHERE {_RETAINED}) AS data_points
  FROM cur) WHERE city_count > 0""")
KPI_CARDS_SQL = _with(f"""
SELECT * FROM (
  SELECT 1 AS position, 'Cities Tracked' AS metric, CAST(count(*) AS DOUBLE) AS value, '' AS unit FROM cur
  UNION ALL SELECT 2, 'Avg Temperature', {_sig15('avg(temperature_c)')}, '°C' FROM cur
  UNION ALL SELECT 3, 'Max Wind Speed', {_sig15('max(wind_speed_kmh)')}, 'km/h' FROM cur
  UNION ALL SELECT 4, 'Active Alerts', CAST(count(*) FILTER (WHERE alert_level <> 'normal') AS DOUBLE), '' FROM cur
  UNION ALL SELECT 5, 'Data Points', CAST(count(*) AS DOUBLE), '' FROM history WHERE {_RETAINED}
) ORDER BY position""")

WEATHER_HISTORY_SQL = _with(f"""
SELECT id, {CURRENT_COLS} FROM history WHERE {_lookback(6)} ORDER BY "timestamp", id""")
TEMPERATURE_SERIES_SQL = _with(f"""
SELECT id, "timestamp", city, temperature_c AS temperature FROM history WHERE {_lookback(6)}
ORDER BY "timestamp", id""")
WIND_SERIES_SQL = _with(f"""
SELECT id, "timestamp", city, wind_speed_kmh AS wind FROM history WHERE {_lookback(6)} ORDER BY "timestamp", id""")
RECENT_ALERTS_SQL = _with(f"""
SELECT id, city, "timestamp", alert_level, alert_message FROM alerts WHERE {_lookback(6)}
ORDER BY "timestamp" DESC, id DESC""")
ALERT_FEED_SQL = _with(f"""
SELECT id, upper(alert_level) AS level, city, "timestamp", alert_message,
       CASE alert_level WHEN 'severe' THEN 'red' WHEN 'warning' THEN 'orange' WHEN 'advisory' THEN 'blue'
            ELSE 'gray' END AS colour
FROM alerts WHERE {_lookback(6)} ORDER BY "timestamp" DESC, id DESC""")
LATEST_HISTORY_SQL = _with(f"""
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS INTEGER) AS rank,
       id, city, temperature_c, humidity_pct, "timestamp" FROM history WHERE {_lookback(6)}
ORDER BY rank LIMIT 20""")
HISTORY_PREVIEW_SQL = _with(f"""
SELECT CAST(row_number() OVER (ORDER BY "timestamp", id) AS INTEGER) AS rank,
       id, city, temperature_c, humidity_pct, wind_speed_kmh, alert_level, "timestamp" FROM history
WHERE {_lookback(6)} ORDER BY rank LIMIT 10""")
LATEST_ALERTS_SQL = _with(f"""
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC NULLS FIRST, id DESC) AS INTEGER) AS rank,
       id, city, alert_level, alert_message, "timestamp" FROM alerts WHERE {_RETAINED}
ORDER BY rank LIMIT 50""")

# Stored-table jobs (stationflow.plans.tables_jobs): what each writes and returns.
UPSERT_CURRENT_SQL = _with(f"SELECT {CURRENT_COLS} FROM cur")
APPEND_HISTORY_SQL = _with(f"SELECT id, {CURRENT_COLS} FROM history")
APPEND_ALERTS_SQL = _with("SELECT id, city, \"timestamp\", alert_level, alert_message FROM alerts")
APPLY_RETENTION_SQL = _with(f"SELECT id, {CURRENT_COLS} FROM history WHERE {_RETAINED}")
BACKFILL_TABLES_SQL = _with(f"""
SELECT id, city, "timestamp", alert_level, alert_message FROM alerts WHERE {_RETAINED}""")

# Request rows of the station catalog (stationflow.plans.poll_jobs.api_requests), chunks of 19.
API_REQUESTS_SQL = """
WITH s AS (
  SELECT station_id, latitude, longitude, row_number() OVER (ORDER BY station_ord, station_id) - 1 AS r
  FROM stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT CAST(r // 19 AS BIGINT) AS chunk, list(station_id ORDER BY r) AS station_ids,
       string_agg(CAST(latitude AS VARCHAR), ',' ORDER BY r) AS latitude,
       string_agg(CAST(longitude AS VARCHAR), ',' ORDER BY r) AS longitude,
       'temperature_2m,relative_humidity_2m,apparent_temperature,precipitation,wind_speed_10m,wind_gusts_10m,weather_code,surface_pressure' AS current,
       'auto' AS timezone
FROM s GROUP BY 1"""

TOPIC_ROUND_TRIP_SQL = f"""
SELECT nullif(city, '') AS message_key,
       CASE WHEN city <> '' THEN row_number() OVER (PARTITION BY city ORDER BY id) - 1 END AS position,
       {RAW_COLS.replace('"timestamp"', "timezone('UTC', " + '"timestamp"' + ")")}
FROM readings"""
