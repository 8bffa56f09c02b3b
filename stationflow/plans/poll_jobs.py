"""Producer-side jobs: station catalog and landed API fetches in, readings and messages out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.ranking import rank_all
from stationflow.sources import polls as P
from stationflow.sources import topic as topic_io
from stationflow.sources.catalog import read_table
from stationflow.sources.messages import encode
from stationflow.storage import work_root
from stationflow.tables import WeatherStore

# Open-Meteo's public forecast endpoint, which serves the "current" variables.
DEFAULT_API_URL = "https://api.open-meteo.com/v1/forecast"


def api_requests(spark: SparkSession, data_dir: str, chunk_size: int = P.DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Request rows for the folder's station catalog."""
    return P.api_requests(read_table(spark, data_dir, "stations"), chunk_size)


def _classified(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The folder's polls, parsed and judged once and written below ``root``.  Only unusable ones keep their body."""
    classified = P.classify_polls(read_table(spark, data_dir, "polls"))
    slim = classified.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))
    slim.write.mode("append").parquet(f"{root}/classified")
    return spark.read.parquet(f"{root}/classified")


def ingest_polls(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten the landed polls into readings; unusable polls are quarantined with a reason.

    The readings are written as a table under ``out_dir`` and returned from there.
    """
    out_dir = out_dir or work_root(spark, "ingest-polls")
    classified = _classified(spark, data_dir, out_dir)
    stations = read_table(spark, data_dir, "stations")
    store = WeatherStore(spark, out_dir)
    store.create_tables()
    store.write_quarantine(P.unusable_polls(classified), 0)
    P.flatten_polls(classified, stations).write.mode("append").parquet(f"{out_dir}/readings")
    return spark.read.parquet(f"{out_dir}/readings")


def poll_to_topic(spark: SparkSession, data_dir: str, topic: str | topic_io.KafkaTopic | None = None) -> DataFrame:
    """The producer job: landed polls → readings → keyed messages on the topic.

    Unusable polls are landed with their reason next to the topic folder.
    Returns ``poll_id, pos, key, value`` of every message sent.
    """
    root = work_root(spark, "poll-to-topic")
    topic = topic or f"{root}/topic"
    classified = _classified(spark, data_dir, root)
    store = WeatherStore(spark, f"{root}/rejects")
    store.create_tables()
    store.write_quarantine(P.unusable_polls(classified), 0)
    readings = P.flatten_polls(classified, read_table(spark, data_dir, "stations"))
    messages = encode(readings, keep=["poll_id", "pos"])
    # Arrival order within the topic: poll id, then position in the request, behind what the topic holds.
    # Polls are numbered, because their ids may be too large to leave room for the position.
    numbered = rank_all(classified.where("reason IS NULL").select("poll_id"), [F.col("poll_id").asc()], "poll_number")
    seq = topic_io.next_seq(spark, topic) + (F.col("poll_number").cast("long") - 1) * F.lit(1 << 20) + F.col("pos")
    staged = messages.join(numbered, "poll_id", "left").withColumn("seq", seq).drop("poll_number")
    staged.write.mode("append").parquet(f"{root}/sent")
    sent = spark.read.parquet(f"{root}/sent")
    topic_io.publish(sent, topic)
    return sent.select("poll_id", "pos", "key", "value")


def fetch_responses(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_API_URL,
                    fetcher: P.Fetcher = P.http_fetch, chunk_size: int = P.DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Fetch the current conditions for the catalog, one request per chunk, and land the responses."""
    root = work_root(spark, "fetch")
    requests = P.api_requests(read_table(spark, data_dir, "stations"), chunk_size)
    P.fetch_responses(requests, base_url, fetcher).write.mode("append").parquet(f"{root}/responses")
    return spark.read.parquet(f"{root}/responses")


def poll_stations(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_API_URL,
                  fetcher: P.Fetcher = P.http_fetch, chunk_size: int = P.DEFAULT_CHUNK_SIZE) -> DataFrame:
    """One whole poll: catalog → requests → landed responses → flat readings."""
    landed = fetch_responses(spark, data_dir, base_url, fetcher, chunk_size)
    polls = landed.select(F.col("chunk").alias("poll_id"), "fetched_at", "station_ids", "http_status", "body",
                          "error")
    return P.flatten_polls(P.classify_polls(polls), read_table(spark, data_dir, "stations"))
