"""Reference SQL (DuckDB dialect) for the question-answering jobs in :mod:`stationflow.plans.question_jobs`."""

from __future__ import annotations

from stationflow.operators.questions import ZERO_SHOT_INSTRUCTIONS

_SQ_DIST = ("list_sum(list_transform(list_zip(q.embedding, e.embedding), "
            "lambda x: (CAST(x[1] AS DOUBLE) - CAST(x[2] AS DOUBLE)) * (CAST(x[1] AS DOUBLE) - CAST(x[2] AS DOUBLE))))")

# Characters Python's str.strip() removes, as an RE2 class.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


EXAMPLE_TEXTS_SQL = "SELECT example_id, concat_ws(' ', question, sql_query, sql_result, answer) AS text FROM examples"

NEAREST_EXAMPLES_SQL = f"""
WITH d AS (
  SELECT q.question_id, e.example_id, {_SQ_DIST} AS distance
  FROM questions q, examples e WHERE q.embedding IS NOT NULL
)
SELECT question_id, CAST(rank AS INTEGER) AS rank, example_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY distance, example_id) AS rank FROM d)
WHERE rank <= 2"""

ROUTE_QUESTIONS_SQL = f"""
WITH d AS (
  SELECT q.question_id, e.name, {_SQ_DIST} AS distance
  FROM questions q, named_queries e WHERE q.embedding IS NOT NULL
), best AS (
  SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY distance, name) = 1
)
SELECT q.question_id, coalesce(b.name, 'free_sql') AS name, b.distance
FROM questions q LEFT JOIN best b USING (question_id)"""

ZERO_SHOT_PROMPTS_SQL = ("SELECT question_id, " + "'" + ZERO_SHOT_INSTRUCTIONS.replace("'", "''")
                         + "Question: ' || question || chr(10) || 'SQL:' AS prompt FROM questions WHERE question IS NOT NULL")

_E1 = _strip("replace(replace(" + _strip("completion") + ", '```sql', ''), '```', '')")
EXTRACT_SQL_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM completions WHERE stage = 'sql' AND completion IS NOT NULL),
s1 AS (SELECT completion_id, question_id, attempt, {_E1} AS s1 FROM c),
s2 AS (SELECT *, CASE WHEN contains(s1, 'SQLQuery:')
                      THEN {_strip("split_part(s1, 'SQLQuery:', -1)")} ELSE s1 END AS s2 FROM s1)
SELECT completion_id, question_id, attempt,
       CASE WHEN contains(s2, 'SQLResult:') THEN {_strip("split_part(s2, 'SQLResult:', 1)")} ELSE s2 END AS sql
FROM s2"""

FINAL_ANSWERS_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM transcripts),
last AS (SELECT * FROM t QUALIFY turn = max(turn) OVER (PARTITION BY conv_id))
SELECT conv_id, turn, role,
  CASE WHEN content_blocks IS NOT NULL THEN
         {_strip("array_to_string(list_transform(list_filter(content_blocks, lambda b: b.type = 'text'), lambda b: coalesce(b.text, '')), ' ')")}
       WHEN content_text IS NOT NULL THEN content_text ELSE 'None' END AS answer
FROM last"""
