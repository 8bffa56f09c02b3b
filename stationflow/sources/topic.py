"""The raw-readings topic: a Kafka topic, or an offline folder with the same columns.

A *topic* argument is either a folder path (offline copy: Parquet files with
``seq, kafka_partition, kafka_offset, broker_ts, key, value``) or a
:class:`KafkaTopic`.  The Kafka paths need the Spark Kafka connector on the
classpath; the folder paths need nothing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.schemas import MESSAGES_SCHEMA

DEFAULT_TOPIC = "raw-weather"


@dataclass(frozen=True)
class KafkaTopic:
    bootstrap_servers: str
    topic: str = DEFAULT_TOPIC
    options: dict[str, str] = field(default_factory=dict)


def _kafka_seq(df: DataFrame) -> DataFrame:
    """Kafka rows as messages; ``seq`` orders by partition, then offset."""
    return df.select(
        ((F.col("partition").cast("long") * F.lit(1 << 48)) + F.col("offset")).alias("seq"),
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_ts"), "key", "value")


def read_stream(spark: SparkSession, topic: str | KafkaTopic, max_files_per_trigger: int | None = None,
                max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The topic as a streaming DataFrame of messages, from the earliest offset.

    The folder source skips files that disappear between listing and reading.
    """
    if isinstance(topic, KafkaTopic):
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", topic.bootstrap_servers)
                  .option("subscribe", topic.topic)
                  .option("startingOffsets", "earliest")
                  .option("failOnDataLoss", "false"))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        for k, v in topic.options.items():
            reader = reader.option(k, v)
        return _kafka_seq(reader.load())
    reader = spark.readStream.schema(MESSAGES_SCHEMA).option("ignoreMissingFiles", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, name = _folder_and_filter(spark, topic)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def _folder_and_filter(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream needs a folder: a single dump file is read as its folder, filtered by name."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return str(hpath.getParent().toString()), hpath.getName()
    return path, None


def read_batch(spark: SparkSession, topic: str | KafkaTopic) -> DataFrame:
    """Everything currently in the topic, as a batch DataFrame."""
    if isinstance(topic, KafkaTopic):
        reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", topic.bootstrap_servers)
                  .option("subscribe", topic.topic).option("startingOffsets", "earliest"))
        for k, v in topic.options.items():
            reader = reader.option(k, v)
        return _kafka_seq(reader.load())
    return spark.read.schema(MESSAGES_SCHEMA).option("ignoreMissingFiles", "true").parquet(topic)


def next_seq(spark: SparkSession, topic: str | KafkaTopic) -> int:
    """The ``seq`` behind all messages of an offline topic folder; 0 for a new one and for a live topic, which counts itself."""
    if isinstance(topic, KafkaTopic):
        return 0
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(topic)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return 0
    newest = read_batch(spark, topic).agg(F.max("seq")).first()[0]
    return 0 if newest is None else newest + 1


def publish(messages: DataFrame, topic: str | KafkaTopic, partitions: int = 16) -> None:
    """Send keyed messages (``key``, ``value`` and an ordering ``seq``) to the topic.

    Messages of one key go to one topic partition (hash of the key), in order of ``seq``.  A live
    partition keeps the order in which it is written, so one task writes it from start to end.
    Offline, ``seq`` is the offset, and a partition can be written by many tasks: rows are
    range-partitioned by (topic partition, seq), which stays balanced even when one city sends a
    third of all messages.
    """
    placed = messages.withColumn("kafka_partition", F.pmod(F.hash(F.col("key")), F.lit(partitions)))
    if isinstance(topic, KafkaTopic):
        ordered = placed.repartition(partitions, "kafka_partition").sortWithinPartitions("kafka_partition", "seq")
        out = ordered.select(
            "key", "value", F.col("kafka_partition").alias("partition"),
            F.array(F.struct(F.lit("seq").alias("key"),
                             F.col("seq").cast("string").cast("binary").alias("value"))).alias("headers"))
        writer = (out.write.format("kafka").option("kafka.bootstrap.servers", topic.bootstrap_servers)
                  .option("topic", topic.topic).option("includeHeaders", "true"))
        for k, v in topic.options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    ordered = (placed.repartitionByRange("kafka_partition", "seq")
               .sortWithinPartitions("kafka_partition", "seq"))
    out = ordered.select(
        F.col("seq").cast("long"), F.col("kafka_partition").cast("int"),
        F.col("seq").cast("long").alias("kafka_offset"), F.current_timestamp().alias("broker_ts"),
        "key", "value")
    out.write.mode("append").parquet(topic)


def land_dump(messages: DataFrame, folder: str, file_rows: int = 100_000, min_files: int = 4) -> str:
    """Write a dump of messages into an offline topic folder, in files of about ``file_rows`` messages.

    Each file holds one contiguous range of ``seq``.  A task reads a whole file, so files stay small
    enough for a batch of several to keep all tasks busy (see :func:`files_per_batch`).
    """
    files = max(min_files, -(-messages.count() // file_rows))
    (messages.select(*MESSAGES_SCHEMA.fieldNames())
     .repartitionByRange(files, "seq").sortWithinPartitions("seq")
     .write.mode("append").parquet(folder))
    return folder


def files_per_batch(spark: SparkSession, folder: str, batches: float) -> int:
    """How many files of an offline topic folder a stream has to read at a time to take about ``batches`` batches."""
    return max(1, math.ceil(len(read_batch(spark, folder).inputFiles()) / batches))


def in_order(messages: DataFrame, parts: int) -> list[DataFrame]:
    """``messages`` cut into ``parts`` of about equal size that follow each other in ``seq``."""
    ends = messages.agg(F.percentile_approx("seq", [i / parts for i in range(1, parts)])).first()[0] or []
    limits = [None, *ends, None]
    return [messages.where((F.lit(True) if low is None else F.col("seq") > low) & (F.lit(True) if high is None else F.col("seq") <= high))
            for low, high in zip(limits, limits[1:])]


def with_position(messages: DataFrame, block: int = 100_000) -> DataFrame:
    """``messages`` with ``position``, the place of each message among those with its key, from 0.

    It follows the offsets and is NULL without a key.  Messages are numbered within blocks of
    offsets, whose sizes then add up, so no task has to hold all messages of one key.
    """
    blocks = messages.withColumn("_block", F.floor(F.col("kafka_offset") / block))
    earlier = Window.partitionBy("key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (blocks.where("key IS NOT NULL").groupBy("key", "_block").agg(F.count("*").alias("_n"))
              .select("key", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("key", "_block").orderBy("kafka_offset")
    return (blocks.withColumn("_place", F.row_number().over(inside) - 1).join(before, ["key", "_block"], "left")
            .withColumn("position", F.col("_before") + F.col("_place")).drop("_block", "_place", "_before"))
