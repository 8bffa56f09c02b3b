"""Notifications of a stream: one whenever a city's alert level changes, the all-clear included.

Per city the stream has to remember its newest time and its level.  Each micro-batch reads what
earlier ones left, and writes its notifications and the cities it changed into partitions of its
own.  A batch replayed after a failure starts from the same state and replaces both, so restarts
neither lose nor repeat a notification.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationflow.functions.weather import NORMAL
from stationflow.operators.current import latest_per_city
from stationflow.operators.enrich import enrich
from stationflow.sources.messages import decoded_columns
from stationflow.streaming.ingest import split_messages

_STATE = "city string, seq long, timestamp timestamp, alert_level string, batch_id long"
_NOTIFICATIONS = ("seq long, city string, timestamp timestamp, previous_level string, alert_level string, "
                  "alert_message string, batch_id long")


def news(messages: DataFrame, state: DataFrame) -> DataFrame:
    """The valid messages that are later than all of their city's earlier ones, with the ``previous_level``.

    ``state(city, seq, timestamp, alert_level)`` holds each city's last news before these messages.
    A message without a timestamp, a late one or a repeated one is no news.
    """
    valid = enrich(decoded_columns(split_messages(messages).where("valid"))).where("timestamp IS NOT NULL")
    columns = ["city", "seq", "timestamp", "alert_level"]
    known = state.select(*columns, F.lit(None).cast("string").alias("alert_message"), F.lit(False).alias("is_new"))
    rows = known.unionByName(valid.select(*columns, "alert_message", F.lit(True).alias("is_new")))
    by_arrival = Window.partitionBy("city").orderBy("is_new", "seq")
    before = by_arrival.rowsBetween(Window.unboundedPreceding, -1)
    later = rows.withColumn("newest", F.max("timestamp").over(before)).where("newest IS NULL OR timestamp > newest")
    return (later.withColumn("previous_level", F.coalesce(F.lag("alert_level").over(by_arrival), F.lit(NORMAL)))
            .where("is_new").drop("newest", "is_new"))


def start_notifications(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                        fail_in_batch: int | None = None) -> StreamingQuery:
    """Write the notifications of a stream whose batches follow the order of arrival below ``path``.

    ``fail_in_batch`` stops the stream halfway through the writes of that batch, to rehearse a restart.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = spark.read.schema(_STATE).parquet(f"{path}/state").where(F.col("batch_id") < batch_id)
        found = news(batch, latest_per_city(earlier, "seq")).withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        try:
            _replace(found.where("alert_level != previous_level"), f"{path}/notifications")
            if batch_id == fail_in_batch:
                raise RuntimeError(f"stopped in batch {batch_id}")
            _replace(latest_per_city(found, "seq").drop("previous_level", "alert_message"), f"{path}/state")
        finally:
            found.unpersist()

    for name, schema in (("state", _STATE), ("notifications", _NOTIFICATIONS)):
        messages.sparkSession.createDataFrame([], schema).write.mode("append").parquet(f"{path}/{name}")
    return (messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_notifications(spark: SparkSession, path: str) -> DataFrame:
    """All notifications that the stream has written below ``path``."""
    return spark.read.schema(_NOTIFICATIONS).parquet(f"{path}/notifications").drop("batch_id")


def _replace(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)
