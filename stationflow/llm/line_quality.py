"""Quality rules: text statistics, and lines that a host repeats across its documents.

Menus, notices and other boilerplate show up as lines that many documents of one host share.
Lines are hashed, the distinct documents of each are counted per host, and lines in more than a
share of the host's documents are removed everywhere but in the host's first document with them.  A document is rejected if the
basic statistics fail or too few words are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.tables import store
from stationflow.llm.text import BLANKS, hash_windows, hash_words, join_rows, lines_of, without_lines, words_of

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_counts(text: str | None, window: int = 5) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated ``window``-word windows."""
    if not text:
        return 0, 0, 0, 0, 0
    words = words_of(text)
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    _, which, times = np.unique(hash_windows(hash_words(words), window), return_inverse=True, return_counts=True)
    steps = np.zeros(len(words) + 1, np.int64)
    repeated = (times[which] > 1).nonzero()[0]
    steps[repeated] += 1
    steps[repeated + window] -= 1
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)), int((np.cumsum(steps) > 0).sum()))


def line_quality(docs: DataFrame, host: str = "source", max_documents: int = 10, max_percent: float = 1.0,
                 min_words: int = 10, max_repeated: int = 20) -> DataFrame:
    """The verdict on every row of ``docs(doc_id, text, <host>)``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated`` % of them in
    repeated windows.  ``cut`` holds the positions of lines found in more than ``max_percent`` % of
    the different texts of the same host, and in more than ``max_documents``, so that chance does
    not decide in a small host; the lowest doc_id with such a line keeps it.  ``kept`` is
    false if the base failed or fewer than ``min_words`` words are left without those lines.
    NULL and empty texts have no words and fail.  Copies of a text count once.  A NULL host is a
    host of its own, and rows without a doc_id never count as the first.
    """
    counted = docs.select("doc_id", "text", F.xxhash64("text").alias("content"), F.xxhash64(F.col(host)).alias("host"))
    measured = store(counted.mapInPandas(
        _measure, "doc_id long, content long, host long, " + ", ".join(f"{c} long" for c in _COUNTS)
        + ", at array<int>, line array<long>, words array<int>")
        .withColumn("row", F.monotonically_increasing_id()), "line-quality")
    lines = (measured.select("row", "doc_id", "content", "host", F.explode(F.arrays_zip("at", "line", "words")).alias("l"))
             .select("row", "doc_id", "content", "host", F.xxhash64("host", "l.line").alias("line"), "l.at", "l.words"))
    # Stored, so that the join can broadcast a small table.
    hosts = store(measured.where("n_words > 0").select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("texts")), "hosts")
    frequent = (lines.groupBy("line", "content").agg(F.min("doc_id").alias("first"), F.min("host").alias("host"))
                .groupBy("line").agg(F.count("*").alias("documents"), F.min("first").alias("first"), F.min("host").alias("host"))
                .where(F.col("documents") > max_documents).join(hosts, "host")
                .where(100 * F.col("documents") > max_percent * F.col("texts")).select("line", "first"))
    removed = (lines.join(frequent, "line").where(~F.col("doc_id").eqNullSafe(F.col("first")))
               .groupBy("row").agg(F.collect_list("at").alias("cut"), F.sum("words").alias("n_cut_words")))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    left = F.col("n_words") - F.col("n_cut_words")
    return (measured.drop("at", "line", "words", "host").join(removed, "row", "left")
            .withColumn("n_cut_words", F.coalesce("n_cut_words", F.lit(0)))
            .withColumn("base_failed", failed).withColumn("kept", ~failed & (left >= min_words)).drop("row"))


def good_documents(docs: DataFrame, **limits) -> DataFrame:
    """The rows of ``docs`` that :func:`line_quality` keeps, without the lines it cuts."""
    verdicts = line_quality(docs, **limits).where("kept").select("doc_id", "content", "cut").dropDuplicates(["doc_id", "content"])
    return (join_rows(docs, verdicts).where("_found IS NOT NULL")
            .withColumn("text", without_lines("text", "_found.cut")).drop("_found"))


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = np.array([text_counts(text) for text in batch["text"]], np.int64).reshape(-1, len(_COUNTS))
        lines = [lines_of(text) for text in batch["text"]]
        out = batch[["doc_id", "content", "host"]].astype({"doc_id": "Int64"})
        out[_COUNTS] = counts
        yield out.assign(at=[x[0] for x in lines], line=[x[1].view(np.int64) for x in lines], words=[x[2] for x in lines])
