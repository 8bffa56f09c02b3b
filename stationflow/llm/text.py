"""Words, lines, hashes and row keys shared by the text operators."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BLANKS = " \t\n\x0b\x0c\r"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8: whatever stands between ASCII blanks (space, tab, line ends)."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every window of ``size`` consecutive hashes (none if there are fewer)."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    # Runs of 1, 2, 4... hashes are joined as the binary digits of the size say.
    total, done, run, width, factor = np.zeros(count, np.uint64), 0, hashes, 1, int(_MULTIPLIER)
    while True:
        if size & width:
            total = total * np.uint64(factor) + run[done:done + count]
            done += width
        if 2 * width > size:
            return mix(total)
        run = run[:-width] * np.uint64(factor) + run[width:]
        width, factor = 2 * width, factor * factor % 2**64


def lines_of(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, hash and number of words of every line with a word, whatever its case and spacing."""
    at, hashes, words = [], [], []
    for i, line in enumerate((text or "").lower().split("\n")):
        found = words_of(line)
        if found:
            at.append(i)
            hashes.append(xxhash.xxh3_64_intdigest(b" ".join(found)))
            words.append(len(found))
    return np.array(at, np.int32), np.array(hashes, np.uint64), np.array(words, np.int32)


def with_content(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``content``, a hash of the text that tells rows of one doc_id apart."""
    return docs.select("doc_id", "text", F.xxhash64("text").alias("content"))


def join_rows(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the columns that ``found`` has for the same ``doc_id`` and text, NULL where it has none.

    They arrive as the struct ``_found``, which cannot clash with columns of ``docs``.
    """
    values = [c for c in found.columns if c not in ("doc_id", "content")]
    right = found.select(F.col("doc_id").alias("_doc_id"), F.col("content").alias("_content"),
                         F.struct(*values).alias("_found"))
    same = docs["doc_id"].eqNullSafe(right["_doc_id"]) & (F.xxhash64(docs["text"]) == right["_content"])
    return docs.join(right, same, "left").drop(right["_doc_id"], right["_content"])


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores in front as make it new to ``df``."""
    taken = {c.lower() for c in df.columns}
    return [next(n for i in range(1, len(taken) + 2) if (n := "_" * i + name).lower() not in taken) for name in names]


@F.pandas_udf(StringType())
def without_lines(text: pd.Series, cut: pd.Series) -> pd.Series:
    """Texts without the lines at the positions ``cut`` (NULL: nothing is cut)."""
    def left(value: str | None, positions: np.ndarray | None) -> str | None:
        if value is None or positions is None:
            return value
        gone = set(positions.tolist())
        return "\n".join(line for i, line in enumerate(value.split("\n")) if i not in gone)

    return pd.Series([left(*row) for row in zip(text, cut)], dtype=object)


def count_words(column: str) -> Column:
    """The number of words of a text column (0 for NULL)."""
    return F.coalesce(F.regexp_count(column, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def any_of(conditions: list[Column]) -> Column:
    """True where one of the conditions holds."""
    return reduce(lambda a, b: a | b, conditions, F.lit(False))
