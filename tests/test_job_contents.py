"""What jobs return over whole tables, for those without reference SQL."""

import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stationflow.plans import poll_jobs, reports


def test_poll_to_topic_sends_every_reading(spark, small_dir):
    readings = {(r["poll_id"], r["pos"]): r for r in poll_jobs.ingest_polls(spark, small_dir).collect()}
    sent = {(r["poll_id"], r["pos"]): r for r in poll_jobs.poll_to_topic(spark, small_dir).collect()}
    assert sent.keys() == readings.keys()
    for at, message in sent.items():
        city, value = readings[at]["city"], json.loads(bytes(message["value"]))
        assert (message["key"] and bytes(message["key"]).decode()) == (city or None)
        assert (value["city"], value["temperature_c"]) == (city, readings[at]["temperature_c"])


def test_polls_with_large_ids_reach_the_topic_in_order(spark, small_dir, tmp_path):
    for name in ("polls", "stations"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name == "polls":
            table = table.withColumn("poll_id", F.col("poll_id") + F.lit(9 * 10**18))
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    topic = f"{tmp_path}/topic"
    sent = poll_jobs.poll_to_topic(spark, str(tmp_path), topic).orderBy("poll_id", "pos").collect()
    poll_jobs.poll_to_topic(spark, str(tmp_path), topic)
    held = spark.read.parquet(topic).orderBy("seq").collect()
    assert [r["value"] for r in held] == 2 * [r["value"] for r in sent] and sent
    assert len({r["seq"] for r in held}) == len(held)


def test_one_poll_reaches_every_located_station(spark, small_dir):
    def answer(url, params, timeout):
        places = params["latitude"].split(",")
        return 200, json.dumps([{"current": {"temperature_2m": float(p)}} for p in places]), None

    rows = poll_jobs.poll_stations(spark, small_dir, "http://weather.invalid", answer, chunk_size=3).collect()
    located = {s["station_id"]: s["latitude"] for s in pq.read_table(f"{small_dir}/stations.parquet").to_pylist()
               if s["latitude"] is not None and s["longitude"] is not None}
    assert {r["station_id"]: r["temperature_c"] for r in rows} == located and len(rows) == len(located)


def test_dashboard_refresh_holds_its_reports(spark, small_dir):
    panels = {}
    for row in reports.dashboard_refresh(spark, small_dir).collect():
        panels.setdefault(row["panel"], {})[row["position"]] = json.loads(row["item"])
    cities = [r["city"] for r in reports.available_cities(spark, small_dir).collect()]
    assert [panels["current"][i + 1]["City"] for i in range(len(cities))] == cities
    assert len(panels["temperature_series"]) == reports.temperature_series(spark, small_dir).count()
    assert len(panels["wind_series"]) == reports.wind_series(spark, small_dir).count()
    assert len(panels.get("alerts", {})) == reports.alert_feed(spark, small_dir).count()
    assert len(panels["kpis"]) == 5
