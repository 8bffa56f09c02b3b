"""Deleting passages that an earlier document, or the same one, already has.

A window is a run of as many words as a passage needs at least, and starts at every word.  Its
smallest hash of a shorter run is its fingerprint, so equal windows have equal fingerprints
wherever they stand.  Neighbouring windows with one fingerprint form a stretch.  Only texts with a
fingerprint that occurs at two places are looked at again: a stretch is compared as a whole if all
stretches with its fingerprint are equal, and window by window if they differ.
Words in any window found at an earlier place go, so a match reaches as far both ways as the texts
agree.

Places are compared through the least place of each window, never pair by pair, so a passage in
a third of all documents costs one row per window and task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stationflow.llm.tables import store
from stationflow.llm.text import count_words, hash_windows, hash_words, join_rows, mix, with_content, words_of

_WORD = re.compile(r"[^ \t-\r]+")
_PLACE = "doc_id long, content long"


def repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``(doc_id, content, cut, n_cut_words)`` for every text of ``docs(doc_id, text)`` that loses words.

    ``cut`` holds ranges of word positions, ``first`` up to but not including ``end``: all runs of at
    least ``min_words`` words that occur at an earlier place, in a lower doc_id or further up in the
    same text.  Occurrences that overlap, as in one word said over and over, are one place.  Rows
    without a doc_id come last.  Rows with equal doc_id and text count as one row and share its
    result.  Case and spacing don't matter.  NULL and empty texts lose nothing.
    """
    texts = with_content(docs)
    marks = store(texts.mapInPandas(lambda b: _fingerprints(b, min_words), f"{_PLACE}, fingerprint array<long>, stretch array<long>"), "fingerprints")
    # Stored, as are `wanted` and `earliest`, so that the joins can broadcast a small table or split the rows of a frequent passage.
    shared = store(marks.select(F.explode(F.arrays_zip("fingerprint", "stretch")).alias("m")).groupBy("m.fingerprint")
                   .agg(F.count("*").alias("n"), (F.min("m.stretch") < F.max("m.stretch")).alias("differ"))
                   .where("n > 1").select("fingerprint", "differ"), "shared")
    wanted = store(marks.select("doc_id", "content", F.explode("fingerprint").alias("fingerprint")).join(shared, "fingerprint")
                   .groupBy("doc_id", "content").agg(F.collect_set(F.when(~F.col("differ"), F.col("fingerprint"))).alias("equal"),
                                                     F.collect_set(F.when(F.col("differ"), F.col("fingerprint"))).alias("differ")),
                   "wanted")
    same = texts["doc_id"].eqNullSafe(wanted["doc_id"]) & (texts["content"] == wanted["content"])
    found = store(texts.join(wanted, same).select(texts["doc_id"], texts["content"], "text", "equal", "differ")
                  .mapInPandas(lambda b: _windows(b, min_words), f"{_PLACE}, run long, first int, end int"), "windows")
    place = F.struct(F.col("doc_id").isNull().alias("unkeyed"), "doc_id", "content", "first")
    earliest = store(found.groupBy("run").agg(F.min(place).alias("earliest"), F.max(place).alias("latest"))
                     .where("earliest < latest").select("run", "earliest"), "repeated")
    return (found.join(earliest, "run").where(place > F.col("earliest"))
            .groupBy("doc_id", "content").agg(F.collect_list("first").alias("first"), F.collect_list("end").alias("end"))
            .mapInPandas(_merged, f"{_PLACE}, first array<int>, end array<int>, n_cut_words long")
            .select("doc_id", "content", F.arrays_zip("first", "end").alias("cut"), "n_cut_words"))


def without_repeats(docs: DataFrame, min_words: int = 50, min_left: int = 10) -> DataFrame:
    """``docs`` without the words that :func:`repeated_lines` cuts.

    A text that loses words and has fewer than ``min_left`` left goes as a whole.
    """
    return (join_rows(docs, repeated_lines(docs, min_words))
            .withColumn("text", _without("text", "_found.cut.first", "_found.cut.end"))
            .where(F.col("_found").isNull() | (count_words("text") >= min_left)).drop("_found"))


@F.pandas_udf(StringType())
def _without(text: pd.Series, first: pd.Series, end: pd.Series) -> pd.Series:
    """Texts without the words in the given ranges (NULL: nothing is cut)."""
    return pd.Series([t if t is None or f is None else without_words(t, zip(f.tolist(), e.tolist()))
                      for t, f, e in zip(text, first, end)], dtype=object)


def without_words(text: str, ranges: Iterator[tuple[int, int]]) -> str:
    """``text`` without ranges of word positions; of the blanks around a range, those with more line ends stay."""
    words, parts, at = [m.span() for m in _WORD.finditer(text)], [], 0
    for first, end in ranges:
        stop = words[first - 1][1] if first else 0
        parts.append(text[at:stop])
        at = words[end][0] if end < len(words) else len(text)
        if first and end < len(words):
            parts.append(max(text[stop:words[first][0]], text[words[end - 1][1]:at], key=lambda blanks: blanks.count("\n")))
    return "".join(parts) + text[at:]


def window_minima(hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of half ``min_words`` words, and the smallest of them in every window."""
    short = (min_words + 1) // 2
    runs = hash_windows(hashes, short)
    size, width, least = min_words - short + 1, 1, runs
    if len(runs) < size:
        return runs, runs[:0]
    while 2 * width <= size:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return runs, np.minimum(least[:len(runs) - size + 1], least[size - width:])


def _hashed(text: str | None) -> np.ndarray:
    return hash_words(words_of(text.lower() if text else text))


def _stretches(hashes: np.ndarray, least: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows, and the first window, the last one and a hash of every stretch."""
    windows = hash_windows(hashes, min_words)
    ends = (least[1:] != least[:-1]).nonzero()[0]
    first, last = np.append(0, ends + 1)[:len(least)], np.append(ends, len(least) - 1)[:len(least)]
    return windows, first, last, mix(windows[first] + mix(windows[last] + (last - first).astype(np.uint64)))


def _fingerprints(batches: Iterator[pd.DataFrame], min_words: int) -> Iterator[pd.DataFrame]:
    """The fingerprint and hash of each text's stretches; those of runs that it repeats also with another hash."""
    for batch in batches:
        fingerprints, stretches = [], []
        for text in batch["text"]:
            hashes = _hashed(text)
            runs, least = window_minima(hashes, min_words)
            _, first, _, stretch = _stretches(hashes, least, min_words)
            chosen, runs = least[first], np.sort(runs)
            again = np.intersect1d(chosen, runs[1:][runs[1:] == runs[:-1]]) if (runs[1:] == runs[:-1]).any() else runs[:0]
            if len(again):
                chosen = np.concatenate((chosen, again, again))
                stretch = np.concatenate((stretch, np.zeros(len(again), np.uint64), np.ones(len(again), np.uint64)))
            fingerprints.append(chosen.view(np.int64))
            stretches.append(stretch.view(np.int64))
        yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "content": batch["content"],
                            "fingerprint": fingerprints, "stretch": stretches})


def _windows(batches: Iterator[pd.DataFrame], min_words: int) -> Iterator[pd.DataFrame]:
    """The stretches and windows to compare; equal windows that overlap are one row."""
    for batch in batches:
        rows = []
        for i, (text, equal, differ) in enumerate(zip(batch["text"], batch["equal"], batch["differ"])):
            hashes = _hashed(text)
            least = window_minima(hashes, min_words)[1]
            windows, start, stop, stretch = _stretches(hashes, least, min_words)
            whole = np.isin(least[start], equal.view(np.uint64))
            first = np.isin(least, differ.view(np.uint64)).nonzero()[0]
            order = np.argsort(windows[first], kind="stable")
            first = first[order]
            run = windows[first]
            apart = (run[1:] != run[:-1]) | (first[1:] - first[:-1] >= min_words)
            new, last = np.append(True, apart)[:len(run)], np.append(apart, True)[:len(run)]
            found = np.concatenate((stretch[whole], run[new])).view(np.int64)
            rows.append((np.full(len(found), i), found, np.concatenate((start[whole], first[new])),
                         np.concatenate((stop[whole], first[last])) + min_words))
        if rows:
            row, run, first, end = map(np.concatenate, zip(*rows))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64").array[row], "content": batch["content"].array[row],
                                "run": run, "first": first, "end": end})


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ranges that overlap or touch as one, in order, and the words in them."""
    for batch in batches:
        firsts, ends = [], []
        for first, end in zip(batch["first"], batch["end"]):
            order = np.argsort(first)
            first, reach = first[order], np.maximum.accumulate(end[order])
            apart = first[1:] > reach[:-1]
            firsts.append(first[np.append(True, apart)])
            ends.append(reach[np.append(apart, True)])
        yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "content": batch["content"], "first": firsts, "end": ends,
                            "n_cut_words": [int((e - f).sum()) for f, e in zip(firsts, ends)]})
