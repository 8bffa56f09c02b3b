"""Rules of the jobs on small rows made up for the tests."""

import json
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F
from stationflow.operators import reports, retrieval
from stationflow.operators.current import latest_per_city
from stationflow.operators.ranking import rank_all
from stationflow.sources import polls


def _readings(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/readings.parquet")


def test_ranks_are_whole_and_unique(spark):
    rows = spark.range(300_000).select(((F.col("id") * 7919) % 300_007).alias("n"), F.repeat(F.lit("x"), 50).alias("wide"))
    ranked = rank_all(rows, [F.col("n").asc()])
    assert ranked.agg(F.count("*"), F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()[:] == (300_000, 1, 300_000, 300_000)


def test_every_station_is_in_one_full_chunk(spark):
    stations = spark.range(10_000).select(F.col("id").alias("station_id"), F.col("id").alias("station_ord"),
                                          F.lit(0.0004).alias("latitude"), F.lit(12.5).alias("longitude"))
    chunks = polls.api_requests(stations, 19).collect()
    assert sorted(i for c in chunks for i in c["station_ids"]) == list(range(10_000))
    assert all(len(c["station_ids"]) == 19 for c in chunks if c["chunk"] < 526)
    assert set(chunks[0]["latitude"].split(",")) == {"0.0004"} and set(chunks[0]["longitude"].split(",")) == {"12.5"}


def test_latest_per_city_shuffles_one_row_per_city_and_task(spark, small_dir):
    plan = latest_per_city(_readings(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan[plan.index("Exchange"):]
    assert "WindowGroupLimit" in before_shuffle


@pytest.mark.parametrize("body, reason, temperatures", [
    ('[{"current":{"temperature_2m":1}},{"current":{"temperature_2m":NaN}}]', None, ["1.0", "nan"]),
    ('[{"current":{"temperature_2m":"NaN"}},{"current":{"temperature_2m":"2"}}]', None, ["None", "None"]),
    ('[{"current":{"temperature_2m":"Infinity","x":{"temperature_2m":1}}},{"current":{"temperature_2m":NaN}}]', None, ["None", "nan"]),
    ('[{"current":{"temperature_2m":1}},{}] trailing', "unparsable body", None),
    ('[{"current":{"temperature_2m":1}},{}],[]', "unparsable body", None),
    ('[{"current":{"temperature_2m":1}},{}]]', "unparsable body", None),
    ("[{'current':{'temperature_2m':1}},{}]", "unparsable body", None),
    ('{"current":{"temperature_2m":1}}', "short response", None),
    ('{"current":{"temperature_2m":1}},{}', "unparsable body", None),
    ("null", "unparsable body", None),
    (None, "unparsable body", None),
])
def test_poll_bodies_are_parsed_strictly(spark, body, reason, temperatures):
    rows = spark.createDataFrame([(1, datetime(2026, 3, 1), [7, 8], 200, body, None)],
                                 "poll_id long, fetched_at timestamp, station_ids array<long>, http_status int, body string, error string")
    classified = polls.classify_polls(rows)
    assert classified.first()["reason"] == reason
    if temperatures:
        measured = polls.requested_measures(classified).orderBy("pos").collect()
        assert [str(r["temperature_c"]) for r in measured] == temperatures


def test_compare_cities_reads_a_generator_once(spark):
    current = spark.createDataFrame([("A", 1.0, 33.8), ("B", 2.0, 35.6)], "city string, temperature_c double, temperature_f double")
    assert [r["city"] for r in reports.compare_cities(current, (c for c in ["B"])).collect()] == ["B"]
    assert reports.compare_cities(current, [None]).count() == 0
    nothing = spark.createDataFrame([], "city string")
    assert reports.select_cities(current, nothing).count() == 2


def test_nearest_in_blocks_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(20, 4)), rng.normal(size=(50, 4))
    queries = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(a)], "question_id long, embedding array<double>")
    refs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(b)], "example_id long, embedding array<double>")
    got = retrieval.nearest(queries, refs, 3, block_values=40, block_queries=6).collect()
    want = {(i, rank + 1, int(j)) for i, q in enumerate(a) for rank, j in enumerate(np.argsort(((b - q) ** 2).sum(1))[:3])}
    assert {(r["question_id"], r["rank"], r["example_id"]) for r in got} == want


def test_several_tasks_make_the_calls(spark):
    requests = polls.api_requests(spark.range(60).select(
        F.col("id").alias("station_id"), F.col("id").alias("station_ord"), F.lit(1.0).alias("latitude"), F.lit(2.0).alias("longitude")), 1)

    def fetched_by(url, params, timeout):
        from pyspark import TaskContext
        return 200, str(TaskContext.get().partitionId()), None

    rows = polls.fetch_responses(requests, "http://weather.invalid", fetched_by, tasks=4).collect()
    assert len(rows) == 60 and len({r["body"] for r in rows}) == 4
    assert all(r["fetched_at"] <= datetime.now(timezone.utc).replace(tzinfo=None) for r in rows)
