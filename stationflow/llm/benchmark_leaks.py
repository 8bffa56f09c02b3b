"""Finding test items of a benchmark in documents, also with a few characters changed.

An item that occurs with at most ``k`` edits keeps one of any ``k + 1`` pieces unchanged.  All pieces
are searched at once; around each hit the bit-parallel edit distance decides.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of benchmark text that are searched in one pass; larger benchmarks take several.
BLOCK_CHARS = 20_000_000
#: Thai, Lao, Burmese and Khmer letters, and those of East Asia but Hangul.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
LEAKS = "array<struct<item_id:long,edits:int,passage:string>>"


def normalise(text: str | None) -> str:
    """Lower case, with one space in place of everything that isn't a letter or digit."""
    return re.sub(r"[\W_]+", " ", (text or "").lower()).strip()


def with_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.05, min_words: int = 5,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with ``leaks``: each item of ``benchmark(item_id, text)`` that a text contains.

    An item counts as contained if a passage differs from it in at most ``edit_share`` of its
    characters, after both are in lower case without punctuation.  ``edits`` is that difference and
    ``passage`` what the document says.  Items of fewer than ``min_words`` words must occur unchanged and
    as whole words; in scripts without blanks, five characters count as a word.
    NULL and empty texts and items contain nothing.  A column ``leaks`` is replaced.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // block_chars
    found = []
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").distinct().collect()
        items = [(r["item_id"], t) for r in rows if (t := normalise(r["text"]))]
        found.append(_search(docs.sparkSession.sparkContext.broadcast((items, edit_share, min_words)))("text"))
    return docs.withColumn("leaks", F.concat(*found))


def _search(shared):
    @F.pandas_udf(LEAKS)
    def search(texts: pd.Series) -> pd.Series:
        find = _finder(shared)
        return pd.Series([find(t) for t in texts], dtype=object)

    return search


@lru_cache(maxsize=4)
def _finder(shared) -> "Finder":
    """The search structure, built once per Python worker."""
    return Finder(*shared.value)


class Finder:
    """All items of one block, ready to be searched in a text."""

    def __init__(self, items: list[tuple[int | None, str]], edit_share: float, min_words: int = 5):
        self.items = items
        self.short = [text.count(" ") < min_words - 1 and not (_UNSPACED.search(text) and len(text) >= 5 * min_words) for _, text in items]
        self.budgets = [0 if short else int(len(text) * edit_share) for short, (_, text) in zip(self.short, items)]
        places: dict[str, list[tuple[int, int]]] = {}
        for i, ((_, text), budget) in enumerate(zip(items, self.budgets)):
            cuts = [len(text) * p // (budget + 1) for p in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                places.setdefault(text[start:end], []).append((i, start))
        self.pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self.pieces.add_word(piece, (len(piece), where))
        self.pieces.make_automaton()

    def __call__(self, text: str | None) -> list[dict]:
        """The items in a text, each with its closest passage."""
        if not text or not self.items:
            return []
        text = normalise(text)
        best: dict[int, tuple[int, str]] = {}
        tried: set[tuple[int, int]] = set()
        for end, (size, where) in self.pieces.iter(text):
            for i, offset in where:
                item, budget = self.items[i][1], self.budgets[i]
                start = end + 1 - size - offset
                if best.get(i, (1,))[0] == 0 or (i, start) in tried:
                    continue
                tried.add((i, start))
                if self.short[i] and not _whole_words(text, start, start + len(item)):
                    continue
                if start >= 0 and text.startswith(item, start):
                    best[i] = 0, item
                    continue
                low = max(0, start - budget)
                window = text[low:max(0, start + len(item) + budget)]
                edits, stop = closest(item, window)
                if edits <= budget and edits < best.get(i, (budget + 1,))[0]:
                    best[i] = edits, window[max(0, stop - len(item)):stop]
        return [{"item_id": self.items[i][0], "edits": edits, "passage": passage} for i, (edits, passage) in sorted(best.items())]


def _whole_words(text: str, start: int, end: int) -> bool:
    """Whether a part of a text begins and ends at a blank or in a script without blanks."""
    return all(at in (0, len(text)) or " " in text[at - 1:at + 1] or _UNSPACED.search(text[at - 1:at + 1]) for at in (start, end))


def closest(item: str, text: str) -> tuple[int, int]:
    """The least edit distance between ``item`` and any part of ``text``, and where that part ends.

    One column of the distance table is held in two integers, a bit per character of the item.
    """
    masks: dict[str, int] = {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = full, 0, len(item)
    best = distance, 0
    for at, char in enumerate(text, 1):
        same = masks.get(char, 0)
        level = (((same & up) + up) ^ up) | same
        more, less = down | ~(level | up) & full, up & level
        distance += bool(more & top) - bool(less & top)
        more, less = more << 1 & full, less << 1 & full
        vertical = same | down
        up, down = less | ~(vertical | more) & full, more & vertical
        if distance < best[0]:
            best = distance, at
    return best


def leaks(docs: DataFrame, benchmark: DataFrame, **limits) -> DataFrame:
    """``(doc_id, item_id, edits, passage)`` for every test item found in a document."""
    return (with_leaks(docs.select("doc_id", "text"), benchmark, **limits)
            .select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*"))
