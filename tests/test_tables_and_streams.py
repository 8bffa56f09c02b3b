"""Stored tables, message round trips and the streaming consumer."""

import math
from datetime import timezone

from pyspark.sql import functions as F

from stationflow.operators.current import keyed_current_rows
from stationflow.operators.enrich import enrich
from stationflow.sources import topic
from stationflow.sources.catalog import newest_timestamp, read_table
from stationflow.storage import work_root
from stationflow.tables import WeatherStore


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_in_two_id_ranges_equals_one_run(spark, data_dir):
    readings = read_table(spark, data_dir, "readings")
    split = readings.agg(F.percentile_approx("id", 0.5)).first()[0]
    store = WeatherStore(spark, work_root(spark, "test-upsert"))
    store.create_tables()
    store.upsert_current(keyed_current_rows(readings.where(F.col("id") <= split)), 0)
    store.upsert_current(keyed_current_rows(readings.where(F.col("id") > split)), 1)
    once = WeatherStore(spark, work_root(spark, "test-upsert-once"))
    once.create_tables()
    once.upsert_current(keyed_current_rows(readings), 0)
    assert _same(store.current(), once.current())
    # Replaying batch 1 gives the same snapshot again.
    store.upsert_current(keyed_current_rows(readings.where(F.col("id") > split)), 1)
    assert _same(store.current(), once.current())


def test_append_twice_and_retention_are_idempotent(spark, small_dir):
    readings = read_table(spark, small_dir, "readings").where(F.col("city").isNotNull())
    enriched = enrich(readings)
    store = WeatherStore(spark, work_root(spark, "test-append"))
    store.create_tables()
    store.append_history(enriched, 0)
    store.append_history(enriched, 0)
    hist = store.history()
    assert hist.count() == readings.count() == hist.select("id").distinct().count()
    as_of = newest_timestamp(readings)
    store.apply_retention(as_of)
    kept = store.history().count()
    store.apply_retention(as_of)
    assert store.history().count() == kept
    cutoff = as_of.replace(tzinfo=None)
    expected = readings.where(F.col("timestamp").isNull() |
                              (F.col("timestamp") >= F.lit(as_of) - F.expr("INTERVAL 24 HOURS"))).count()
    assert kept == expected and cutoff is not None
    # The stored table itself has no expired row, and a new catalog finds its files again.
    plain = spark.table(f"{store.database}.weather_history").where(F.col("timestamp") < F.lit(as_of) - F.expr("INTERVAL 24 HOURS"))
    assert plain.count() == 0
    again = WeatherStore(spark, store.root, database=f"{store.database}_again")
    again.create_tables()
    assert again.history().count() == readings.count()


def test_batches_write_only_their_cities_and_can_be_joined(spark):
    store = WeatherStore(spark, work_root(spark, "test-compact"))
    store.create_tables()
    row = spark.range(1).select(F.lit("A").alias("city"), *[F.lit(None).cast(t).alias(c) for c, t in
                                                          ((f.name, f.dataType) for f in store.table("current_weather").schema)
                                                          if c not in ("city", "seq", "batch_id")])
    for batch, city, seq in [(0, "A", 1), (1, "B", 2), (2, "A", 3), (3, "A", 2)]:
        store.upsert_current(row.withColumn("city", F.lit(city)).withColumn("seq", F.lit(seq).cast("long")), batch)
    assert store.table("current_weather").count() == 4
    for _ in range(2):
        assert {r["city"] for r in store.current().collect()} == {"A", "B"} and store.current().count() == 2
        assert store.table("current_weather").agg(F.max("seq")).first()[0] == 3
        store.compact_current()
    assert {(r["city"], r["seq"]) for r in store.table("current_weather").collect()} == {("A", 3), ("B", 2)}


def test_a_larger_dump_takes_no_more_batches_but_more_files_in_each(spark, tmp_path):
    # Messages made up for the test.
    messages = spark.range(1000).selectExpr("id AS seq", "0 AS kafka_partition", "id AS kafka_offset", "timestamp_micros(id) AS broker_ts",
                                            "CAST('ultu' AS BINARY) AS key", "CAST('{}' AS BINARY) AS value")
    for rows, files in ((1000, 4), (50, 20)):
        folder = topic.land_dump(messages, f"{tmp_path}/{rows}", file_rows=rows)
        assert topic.files_per_batch(spark, folder, 4) == files // 4
    parts = [[r["seq"] for r in part.select("seq").collect()] for part in topic.in_order(messages, 3)]
    assert sum(map(sorted, parts), []) == list(range(1000)) and all(parts)
