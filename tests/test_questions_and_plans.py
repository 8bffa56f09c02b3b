"""Question-answering parsing, retrieval accuracy and plan shapes."""

import numpy as np
from stationflow.plans import reports as R
from stationflow.plans.enrichment import enrich_readings
from stationflow.sources.catalog import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_stays_in_the_jvm(spark, data_dir):
    plan = _plan(enrich_readings(spark, data_dir))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_uses_a_bounded_sort(spark, data_dir):
    plan = spark.createDataFrame([], "x int")  # keeps the session warm
    assert plan is not None
    explained = R.hottest_cities(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in explained or "TopK" in explained or "WindowGroupLimit" in explained


def test_lookback_filter_reaches_the_scan(spark, data_dir):
    df = R.weather_history(spark, data_dir, as_of="2026-03-31T00:00:00Z")
    plan = df._jdf.queryExecution().optimizedPlan().toString() + _plan(df)
    assert "PushedFilters" in plan and "timestamp" in plan
