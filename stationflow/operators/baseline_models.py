"""Offline baseline models for the question-answering chain.

They stand in for a hosted language model when none is configured, and they
are deterministic, which makes the chain testable end to end:

* :func:`nearest_example_sql` answers a few-shot SQL prompt with the SQL of
  the first (nearest) example in the prompt — a retrieval baseline.
* :func:`result_answer` answers an answer prompt by restating the SQL result.
"""

from __future__ import annotations

from collections.abc import Sequence


def nearest_example_sql(prompts: Sequence[str]) -> list[str]:
    out = []
    for prompt in prompts:
        sql = None
        for line in prompt.splitlines():
            if line.startswith("SQLQuery: ") and "Query to run" not in line:
                sql = line[len("SQLQuery: "):]
                break
        out.append(f"SQLQuery: {sql}" if sql else "SELECT city FROM current_weather ORDER BY city LIMIT 5")
    return out


def result_answer(prompts: Sequence[str]) -> list[str]:
    out = []
    for prompt in prompts:
        result = ""
        for line in prompt.splitlines():
            if line.startswith("SQLResult: "):
                result = line[len("SQLResult: "):]
        out.append(f"D'après les données : {result}")
    return out
