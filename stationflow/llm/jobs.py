"""The jobs of this package: each reads whole tables of a data folder and returns a table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.benchmark_leaks import leaks
from stationflow.llm.clustering import clusters
from stationflow.llm.line_quality import line_quality
from stationflow.llm.mixing import mixed
from stationflow.llm.near_copies import near_copies
from stationflow.llm.page_text import page_texts
from stationflow.llm.personal_data import personal_data
from stationflow.llm.quality_model import fit, quality_score
from stationflow.llm.repeated_lines import repeated_lines
from stationflow.llm.tables import store
from stationflow.llm.text import join_rows
from stationflow.llm.token_alignment import token_alignment
from stationflow.llm.url_model import url_verdicts
from stationflow.llm.web_archives import archive, read_archive
from stationflow.sources.catalog import read_table

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL, allowed or blocked by a rule or else by the character model."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_verdicts(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def find_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words stand in passages that an earlier one has, and which."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = join_rows(docs, repeated_lines(docs))
    return found.select("doc_id", F.coalesce("_found.cut", F.array().cast("array<struct<first:int,end:int>>")).alias("cut_words"),
                        F.coalesce("_found.n_cut_words", F.lit(0)).alias("n_cut_words"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, word for word or nearly so."""
    return leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def score_quality(spark: SparkSession, data_dir: str, good_from: float = 0.3) -> DataFrame:
    """Every document's chance of being good, learned from the labels of four fifths of the documents."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = fit(docs, labels)
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(model, docs).alias("score"))
            .withColumn("predicted", (F.col("score") >= good_from).cast("int")))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training order of all documents, with small sources repeated up to four times."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixed(docs).select("doc_id", "source", "repeat", "block", "position")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    return personal_data(read_table(spark, data_dir, "documents"))


def check_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text statistics and whether the quality rules keep it."""
    found = line_quality(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "n_cut_words")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC bundles and list what the bundles hold."""
    bundles = store(archive(read_table(spark, data_dir, "pages")), "warc")
    return read_archive(bundles).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies, with the one to keep."""
    return near_copies(read_table(spark, data_dir, "documents"), percent=85)


def align_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary fall together in every document.

    The vocabularies lie in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents")
    return token_alignment(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def cluster_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster among 16, its distance from the centroid, and the sums of these distances."""
    centroid = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return clusters(read_table(spark, data_dir, "embeddings"), k=16, rounds=3).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroid.alias("centroid_sha256"), "n_measured")


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts and other texts around it."""
    return page_texts(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
