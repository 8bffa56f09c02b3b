"""Reference SQL (DuckDB dialect) for jobs of :mod:`stationflow.plans.monitoring`."""

from __future__ import annotations

from stationflow.plans.reports_sql import ENRICHED_CTE, _sig15

_RANK = "CASE alert_level WHEN 'severe' THEN 3 WHEN 'warning' THEN 2 WHEN 'advisory' THEN 1 ELSE 0 END"
_NAME = "CASE {x} WHEN 3 THEN 'severe' WHEN 2 THEN 'warning' WHEN 1 THEN 'advisory' ELSE 'normal' END"

DAILY_WEATHER_SQL = f"""
WITH {ENRICHED_CTE.strip()},
once AS (SELECT DISTINCT * EXCLUDE (id) FROM history WHERE "timestamp" IS NOT NULL),
plain AS (
  SELECT *, {_RANK} AS level, nullif(humidity_pct, 'NaN'::DOUBLE) AS h_, nullif(wind_gusts_kmh, 'NaN'::DOUBLE) AS g_
  FROM once
),
days AS (
  SELECT city, "timestamp"::DATE AS day, count(*) AS readings, min(t_) AS t_min, avg(t_) AS t_avg, max(t_) AS t_max,
         avg(h_) AS h_avg, max(w_) AS w_max, max(g_) AS g_max, max(p_) AS p_max,
         count(*) FILTER (weather_code IN (0, 1)) AS clear_readings,
         count(*) FILTER (weather_code IN (51, 53, 55, 56, 57, 61, 63, 65, 66, 67, 80, 81, 82)) AS rain_readings,
         count(*) FILTER (weather_code IN (71, 73, 75, 77, 85, 86)) AS snow_readings,
         max(level) AS worst
  FROM plain GROUP BY ALL
)
SELECT city, day, readings, t_min, {_sig15('t_avg')}, t_max, {_sig15('h_avg')}, w_max, g_max, p_max,
       clear_readings, rain_readings, snow_readings, {_NAME.format(x='worst')}
FROM days"""

ALERT_EPISODES_SQL = f"""
WITH {ENRICHED_CTE.strip()},
polls AS (
  SELECT city, "timestamp" AS polled_at, max({_RANK}) AS level FROM history WHERE "timestamp" IS NOT NULL GROUP BY ALL
),
neighbours AS (
  SELECT *, lag(level) OVER w AS level_before, lag(polled_at) OVER w AS before, lead(polled_at) OVER w IS NULL AS is_last
  FROM polls WINDOW w AS (PARTITION BY city ORDER BY polled_at)
),
numbered AS (
  SELECT *, count(*) FILTER (level > 0 AND NOT coalesce(level_before > 0 AND polled_at - before <= INTERVAL 6 HOUR, false))
         OVER (PARTITION BY city ORDER BY polled_at) AS episode
  FROM neighbours
)
SELECT city, min(polled_at), max(polled_at), count(*), {_NAME.format(x='max(level)')}, bool_or(is_last)
FROM numbered WHERE level > 0 GROUP BY city, episode"""

QUESTION_REPORT_SQL = r"""
WITH texts AS (
  SELECT question_id, asked_at, trim(regexp_replace(replace(lower(nfc_normalize(coalesce(question, ''))), '’', ''''),
         '[\s\p{Z}\x{0B}\x{85}]+', ' ', 'g')) AS question
  FROM questions
),
answers AS (
  SELECT question_id, min(created_at) AS answered_at FROM completions
  WHERE stage = 'answer' AND regexp_matches(completion, '[^\s\p{Z}\x{0B}\x{85}]') GROUP BY question_id
)
SELECT question, count(*), timezone('UTC', min(asked_at)), timezone('UTC', max(asked_at)), count(answered_at),
       avg(epoch_us(answered_at) - epoch_us(asked_at)) / 1e6
FROM texts LEFT JOIN answers USING (question_id) GROUP BY question"""
