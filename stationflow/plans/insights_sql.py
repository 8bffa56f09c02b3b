"""Reference SQL (DuckDB dialect) for jobs of :mod:`stationflow.plans.insights`."""

from __future__ import annotations

_PLACE = r"""nullif(trim(regexp_replace(lower(nfc_normalize(city)), '[\s\p{Z}\x{0B}\x{85}]+', ' ', 'g')), '') AS town,
         nullif(country, '') AS land, nullif(latitude, 'NaN'::DOUBLE) AS north, nullif(longitude, 'NaN'::DOUBLE) AS east"""

IDENTIFY_STATIONS_SQL = f"""
WITH sent AS (SELECT id, {_PLACE} FROM readings),
known AS (SELECT station_id, {_PLACE} FROM stations),
fitting AS (
  SELECT r.id, count(DISTINCT station_id) AS fits, min(station_id) AS station_id
  FROM sent r JOIN known s
    ON (coalesce(r.town = s.town, false) OR coalesce(r.north = s.north AND r.east = s.east, false))
   AND coalesce(r.town = s.town, true) AND coalesce(r.land = s.land, true)
   AND coalesce(r.north = s.north, true) AND coalesce(r.east = s.east, true)
  GROUP BY r.id
)
SELECT r.id, CASE WHEN fits = 1 THEN station_id END, coalesce(fits, 0) FROM readings r LEFT JOIN fitting USING (id)"""

FAULTY_READINGS_SQL = """
WITH taken AS (
  SELECT DISTINCT city, timezone('UTC', "timestamp") AS taken_at, measure, value
  FROM (UNPIVOT readings ON temperature_c, apparent_temperature_c, humidity_pct, pressure_hpa INTO NAME measure VALUE value)
  WHERE city IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(value)
),
near AS (
  SELECT a.*, b.value AS other FROM taken a JOIN taken b
    ON a.city = b.city AND a.measure = b.measure
   AND b.taken_at BETWEEN a.taken_at - INTERVAL 6 HOUR AND a.taken_at + INTERVAL 6 HOUR
),
usual AS (SELECT city, taken_at, measure, value, median(other) AS usual, count(*) AS n FROM near GROUP BY ALL),
spread AS (
  SELECT city, taken_at, measure, value, usual, median(abs(other - usual)) AS spread
  FROM near JOIN usual USING (city, taken_at, measure, value) WHERE n >= 5 GROUP BY ALL
)
SELECT * FROM spread WHERE abs(value - usual) > 5 * 1.4826::DOUBLE * spread"""
