"""Structured Streaming consumer: topic → decode → quarantine → enrich → tables.

The streaming plan itself is stateless (decode and enrich are projections);
each micro-batch is fanned out to the stored tables in ``foreachBatch`` with
distributed writes only.  Every write of batch ``N`` replaces that batch's own
partitions, so a batch replayed after a failure or a restart from the
checkpoint never doubles its output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationflow.operators.current import keyed_current_rows, latest_per_city
from stationflow.operators.enrich import enrich
from stationflow.operators.timeutil import RETENTION_HOURS
from stationflow.schemas import DERIVED_COLUMNS, RAW_COLUMNS
from stationflow.sources.messages import decode, decoded_columns, with_reject_reason
from stationflow.tables import WeatherStore, retained


def enriched_messages(messages: DataFrame) -> DataFrame:
    """``seq``, the 13 decoded fields and the 7 derived ones, for every message.

    Malformed values give rows of NULLs (quarantine is a separate step).  Works
    on batch and streaming DataFrames alike.
    """
    decoded = decoded_columns(decode(messages, keep=["seq"]))
    return enrich(decoded).select("seq", *RAW_COLUMNS, *DERIVED_COLUMNS)


def split_messages(messages: DataFrame) -> DataFrame:
    """Decoded messages with ``reason`` / ``valid`` and the raw text kept for rejects."""
    decoded = decode(messages, keep=["seq", "value"])
    return with_reject_reason(decoded)


class FanoutWriter:
    """``foreachBatch`` callback that maintains the three tables of a store."""

    def __init__(self, store: WeatherStore, as_of, retention_hours: int = RETENTION_HOURS,
                 fail_after_history_in_batch: int | None = None):
        self.store = store
        self.as_of = as_of
        self.retention_hours = retention_hours
        # Test hook: raise after the history write of this batch, before the
        # other writes, to exercise replay of a half-written batch.
        self.fail_after_history_in_batch = fail_after_history_in_batch

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        split = split_messages(batch).persist()
        try:
            if split.isEmpty():
                return
            rejects = split.where(~F.col("valid")).select(
                F.col("seq").alias("source_id"), F.col("value").cast("string").alias("raw"), "reason")
            self.store.write_quarantine(rejects, batch_id)
            valid = decoded_columns(split.where(F.col("valid"))).drop("value", "reason", "valid")
            enriched = retained(enrich(valid).withColumn("id", F.col("seq")), self.as_of, self.retention_hours)
            self.store.append_history(enriched, batch_id)
            if self.fail_after_history_in_batch == batch_id:
                self.fail_after_history_in_batch = None
                raise RuntimeError(f"injected failure in batch {batch_id}")
            self.store.append_alerts(enriched, batch_id)
            self.store.upsert_current(keyed_current_rows(valid, "seq"), batch_id)
            self.store.apply_retention(self.as_of, self.retention_hours)
        finally:
            split.unpersist()


def start_ingest(spark: SparkSession, messages: DataFrame, store: WeatherStore, checkpoint: str, as_of,
                 trigger: dict | None = None, fanout: Callable | None = None) -> StreamingQuery:
    """Start the consumer: create tables if absent, then fan each batch out.

    ``trigger`` defaults to processing all available data and stopping
    (backfill); pass ``{"processingTime": "30 seconds"}`` for a continuous run.
    """
    store.create_tables()
    writer = fanout or FanoutWriter(store, as_of)
    trigger = trigger or {"availableNow": True}
    return (messages.writeStream.foreachBatch(writer)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start())


def start_enrich(messages: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decode and enrich the stream into a Parquet sink (exactly-once file sink)."""
    trigger = trigger or {"availableNow": True}
    return (enriched_messages(messages).writeStream.format("parquet")
            .option("path", sink_path).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def latest_per_city_stream(messages: DataFrame) -> DataFrame:
    """Streaming aggregation: per city the valid message of largest ``seq``.

    State holds one row per city; late messages overwrite newer ones, as the
    arrival order decides.  Partial aggregation runs before the state shuffle.
    """
    split = split_messages(messages).where(F.col("valid"))
    enriched = enrich(decoded_columns(split))
    latest = enriched.groupBy("city").agg(
        F.max_by(F.struct("seq", "timestamp", "alert_level"), "seq").alias("m"))
    return latest.select("city", F.col("m.seq").alias("seq"), F.col("m.timestamp").alias("timestamp"),
                         F.col("m.alert_level").alias("alert_level"))


def start_latest(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep :func:`latest_per_city_stream` below ``path``.  A batch writes only the cities that it changed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))

    trigger = trigger or {"availableNow": True}
    return (latest_per_city_stream(messages).writeStream.outputMode("update")
            .foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest row of every city among those that the batches wrote."""
    schema = "city string, seq long, timestamp timestamp, alert_level string, batch_id long"
    return latest_per_city(spark.read.schema(schema).parquet(path), "seq").drop("batch_id")
