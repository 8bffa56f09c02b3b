"""From raw documents to a training mix: quality rules, deduplication, decontamination and mixing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.llm.benchmark_leaks import with_leaks
from stationflow.llm.line_quality import good_documents
from stationflow.llm.mixing import mixed
from stationflow.llm.near_copies import without_near_copies
from stationflow.llm.repeated_lines import without_repeats
from stationflow.llm.tables import store
from stationflow.sources.catalog import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their host's boilerplate lines."""
    return good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier document has."""
    return without_repeats(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return without_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark table."""
    return with_leaks(docs, read_table(spark, data_dir, "benchmark")).where("size(leaks) = 0").drop("leaks")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents in training order, with small sources repeated up to four times."""
    return mixed(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's result is a table on shared storage."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
