"""Near-duplicate documents through an inverted index of MinHash coordinates.

Every document becomes the set of its word windows, and the set a signature of minima.  Equal
sets are one set from then on.  A pair as similar as wanted agrees in at least ``t`` of the ``k``
coordinates, so it shares one of the ``k - t + 1`` that come first in any common order; sets are
posted under those only, rarest values first, which skips the long lists.  Sets that meet in a
list are compared by their whole signatures, and what passes is confirmed on the full sets.

Only links that join something new are kept, never all pairs of a group.  A list or group that is
too large for one task is cut into blocks.  A few of its sets visit every block, which links most
of the group.  Only sets that are still apart from the largest part then meet the other blocks too,
so a group of copies is moved in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.components import components
from stationflow.llm.tables import brought_together, runs, store
from stationflow.llm.text import free_names, hash_windows, hash_words, mix, words_of

COORDINATES = 64
#: A pair exactly as similar as wanted is missed with at most this chance.
MISSED = 1e-5
#: Slots that the frequencies of coordinate values are counted in.
SLOTS = 1 << 16
#: Sets of one list, and word windows of one group, that a block holds on average.
LIST_BLOCK, GROUP_BLOCK = 4096, 500_000
#: Sets of a list or group that visit all of its blocks, on average.
VISITORS = 16

#: Tells which of some rows are like row ``i``.
Alike = Callable[[int, np.ndarray], np.ndarray]

_rng = np.random.default_rng(20_260_301)
_FLIPS = _rng.integers(0, 2**63, COORDINATES, dtype=np.uint64)
_FACTORS = _rng.integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TAGS = _rng.integers(0, 2**63, COORDINATES, dtype=np.uint64)


def near_copies(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs(doc_id, text)``.

    Two documents are linked if the intersection of their sets of ``words``-word windows, in
    lower case, is at least ``percent`` % of the union.  ``component_id`` is the smallest doc_id
    reached over links, and ``kept`` marks the rows that carry it.  A text of fewer words is one
    window; an empty or NULL text has none, is linked with nothing and kept.  Rows that repeat a
    doc_id share its verdict.  Rows without a doc_id are kept if all of their component lack one.
    """
    marked, named = _groups(docs, percent, words)
    return (marked.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") == 0, F.col("doc_id"))
                        .otherwise(F.col("first.doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def without_near_copies(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """One row of every group of near copies in ``docs``, see :func:`near_copies`.

    It is the one with the lowest doc_id, and of several texts under that doc_id the one with the
    smallest text hash.  Rows without a doc_id come last.  Rows without words are all kept.
    """
    key, content = free_names(docs, "doc_id", "content")
    first = _groups(docs, percent, words)[1].select(F.col("first.doc_id").alias(key), F.col("first.content").alias(content)).distinct()
    same = docs["doc_id"].eqNullSafe(first[key]) & (F.xxhash64(docs["text"]) == first[content])
    has_words = F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    return (docs.where(has_words).join(first, same).dropDuplicates([key, content]).drop(key, content)
            .unionByName(docs.where(~has_words)))


def _groups(docs: DataFrame, percent: int, words: int) -> tuple[DataFrame, DataFrame]:
    """Every row's set of word windows, and for every set the ``first`` row of its group."""
    marked = store(docs.select("doc_id", "text", F.xxhash64("text").alias("content"))
                   .mapInPandas(lambda b: _signatures(b, words),
                                "doc_id long, content long, n_shingles long, set_key long, signature binary"),
                   "signatures")
    sets = store(marked.where("n_shingles > 0").groupBy("set_key").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unkeyed"), "doc_id", "content")).alias("sample"),
        F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")), "sets")
    similar = components(_candidates(sets, matches_needed(percent / 100)))
    links = _confirmed(docs, sets, similar, percent, words)
    joined = (sets.select("set_key", "sample")
              .join(components(links).withColumnRenamed("node", "set_key"), "set_key", "left")
              .withColumn("component", F.coalesce("component", "set_key")))
    firsts = joined.groupBy("component").agg(F.min("sample").alias("first"))
    return marked, joined.join(firsts, "component").select("set_key", "first")


def matches_needed(similarity: float) -> int:
    """The coordinates in which a pair of this similarity agrees, but for a chance of ``MISSED``."""
    below, t = 0.0, 0
    while True:
        below += comb(COORDINATES, t) * similarity**t * (1 - similarity) ** (COORDINATES - t)
        if below > MISSED:
            return max(t, 1)
        t += 1


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct word windows of a text, A-Z in lower case."""
    hashes = hash_words([w.lower() for w in words_of(text)])
    return np.unique(hash_windows(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def _signatures(batches: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts, keys, signatures = [], [], []
        for text in batch["text"]:
            found = shingle_set(text, words)
            lowest = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
            for i in range(0, len(found), 4096):
                part = (found[i:i + 4096, None] ^ _FLIPS) * _FACTORS
                lowest = np.minimum(lowest, part.min(axis=0))
            counts.append(len(found))
            keys.append(xxhash.xxh3_64_intdigest(found.tobytes()) - 2**63)
            signatures.append((lowest >> np.uint64(32)).astype(np.uint32).tobytes())
        yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "content": batch["content"],
                            "n_shingles": counts, "set_key": np.array(keys, np.int64), "signature": signatures})


def _values(signatures: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Signatures as rows, and a hash of every coordinate with its value."""
    rows = np.frombuffer(b"".join(signatures), np.uint32).reshape(-1, COORDINATES)
    return rows, mix(rows.astype(np.uint64) ^ _TAGS)


def _frequencies(sets: DataFrame) -> np.ndarray:
    """How often values fall into each slot: a table of fixed size, whatever the input."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            if len(batch):
                total += np.bincount((_values(batch["signature"])[1] % np.uint64(SLOTS)).ravel().astype(np.int64),
                                     minlength=SLOTS)
        used = total.nonzero()[0]
        yield pd.DataFrame({"slot": used, "n": total[used]})

    found = np.zeros(SLOTS, np.int64)
    for slot, n in (sets.select("signature").mapInPandas(count, "slot long, n long")
                    .groupBy("slot").agg(F.sum("n")).collect()):
        found[slot] = n
    return found


def _candidates(sets: DataFrame, needed: int) -> DataFrame:
    """Links ``(a, b)`` that connect all sets whose signatures agree in ``needed`` coordinates."""
    counts = sets.sparkSession.sparkContext.broadcast(_frequencies(sets))
    posted = COORDINATES - needed + 1

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = counts.value
        for batch in batches:
            if batch.empty:
                continue
            rows, values = _values(batch["signature"])
            often = seen[(values % np.uint64(SLOTS)).astype(np.int64)]
            order = np.lexsort((values, often), axis=1)[:, :posted]
            often = np.take_along_axis(often, order, 1).ravel()
            yield pd.DataFrame({"group_id": np.take_along_axis(values, order, 1).ravel().view(np.int64), "members": often,
                                "blocks": _list_blocks(often, seen, LIST_BLOCK), "set_key": np.repeat(batch["set_key"].to_numpy(), posted),
                                "content": np.repeat(np.array([r.tobytes() for r in (rows & 255).astype(np.uint8)], object), posted)})

    def compare(signatures: pd.Series) -> Alike:
        rows = np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, COORDINATES)
        return lambda i, left: (rows[left] == rows[i]).sum(axis=1) >= needed

    lists = sets.select("set_key", "signature").mapInPandas(
        post, "group_id long, members long, blocks long, set_key long, content binary")
    return _linked(lists, compare, bool((_list_blocks(counts.value, counts.value, LIST_BLOCK) > 1).any()))


def _list_blocks(often: np.ndarray, seen: np.ndarray, size: int) -> np.ndarray:
    """The blocks of about ``size`` sets in lists whose slots were ``seen`` so ``often``, less what other lists add to a slot."""
    return 1 + (np.maximum(often - 2 * seen.mean(), 0) // size).astype(np.int64)


def _linked(rows: DataFrame, compare: Callable[[pd.Series], Alike], any_large: bool) -> DataFrame:
    """Links ``(a, b)`` that connect all sets of a group that ``compare`` finds alike, over any others.

    ``rows(group_id, members, blocks, set_key, content)`` holds the sets of each group, how many they
    are and in how many blocks they are compared; ``any_large`` tells if any group has several.
    """
    kind = rows.schema["content"].dataType.simpleString()

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            blocks, own = batch["blocks"].to_numpy(), _own_block(batch["set_key"], batch["blocks"])
            visits = _own_block(batch["set_key"], batch["members"]) < VISITORS
            rows = batch[["group_id", "set_key", "content"]]
            yield rows.assign(block=own)
            for other in range(int(blocks[visits].max(initial=0))):
                there = visits & (blocks > other) & (own != other)
                yield rows[there].assign(block=other)

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in runs(batches, ["group_id", "block"]):
            yield _links(group["set_key"].to_numpy(), compare(group["content"]), np.arange(len(group)))

    dealt = rows.mapInPandas(deal, f"group_id long, set_key long, content {kind}, block long")
    links = brought_together(dealt, ["group_id", "block"]).mapInPandas(meet, "a long, b long")
    if not any_large:
        return links
    links = store(links, "block-links")
    return links.unionByName(_across_blocks(rows.where("blocks > 1"), components(links), compare))


def _across_blocks(rows: DataFrame, parts: DataFrame, compare: Callable[[pd.Series], Alike]) -> DataFrame:
    """Links between sets of different ``parts(node, component)``, each with all blocks of its group.

    Sets of the group's largest part stay in their own block; the rest, cut into blocks as well, comes to them.
    """
    kind = rows.schema["content"].dataType.simpleString()
    placed = store(rows.join(parts.select(F.col("node").alias("set_key"), F.col("component").alias("part")), "set_key", "left")
                   .withColumn("part", F.coalesce("part", "set_key")), "large-groups")
    largest = (placed.groupBy("group_id", "part").agg(F.count("*").alias("n")).groupBy("group_id")
               .agg(F.max_by("part", F.struct("n", "part")).alias("main"), (1 - F.max("n") / F.sum("n")).alias("apart")).where("apart > 0"))
    split = placed.join(largest, "group_id").withColumn("rest_blocks", F.ceil(F.col("apart") * F.col("blocks")))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            blocks, rest_blocks = batch["blocks"].to_numpy(), batch["rest_blocks"].to_numpy()
            own, own_rest = _own_block(batch["set_key"], batch["blocks"]), _own_block(batch["set_key"], batch["rest_blocks"])
            apart = (batch["part"] != batch["main"]).to_numpy()
            rows = batch[["group_id", "set_key", "part", "content"]]
            for rest in range(int(rest_blocks.max(initial=0))):
                yield rows[rest_blocks > rest].assign(rest=rest, block=own[rest_blocks > rest])
            for other in range(int(blocks[apart].max(initial=0))):
                there = apart & (blocks > other) & (own != other)
                yield rows[there].assign(rest=own_rest[there], block=other)

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in runs(batches, ["group_id", "rest", "block"]):
            yield _links(group["set_key"].to_numpy(), compare(group["content"]), group["part"].to_numpy())

    dealt = split.mapInPandas(deal, f"group_id long, set_key long, part long, content {kind}, rest long, block long")
    return brought_together(dealt, ["group_id", "rest", "block"]).mapInPandas(meet, "a long, b long")


def _own_block(keys: pd.Series, blocks: pd.Series) -> np.ndarray:
    """A block for every key, out of as many as its row says."""
    return (mix(keys.to_numpy().view(np.uint64)) % blocks.to_numpy().astype(np.uint64)).astype(np.int64)


def _links(keys: np.ndarray, alike: Alike, parts: np.ndarray) -> pd.DataFrame:
    """Links that connect whatever ``alike`` connects; rows of one part are connected already.

    A row is compared only with rows not reached yet.
    """
    left, a, b = np.arange(len(keys)), [], []
    while len(left) > 1:
        first = parts[left] == parts[left[0]]
        reached, left = list(left[first]), left[~first]
        while reached and len(left):
            i = reached.pop()
            new = left[alike(i, left)]
            if len(new):
                a.extend([keys[i]] * len(new))
                b.extend(keys[new])
                joined = np.isin(parts[left], parts[new])
                reached.extend(left[joined])
                left = left[~joined]
    return pd.DataFrame({"a": np.array(a, np.int64), "b": np.array(b, np.int64)})


def _confirmed(docs: DataFrame, sets: DataFrame, similar: DataFrame, percent: int, words: int) -> DataFrame:
    """Links between the sets of each group that are similar enough by their full sets."""
    members = sets.select("set_key", "n_shingles", "sample").join(similar.withColumnRenamed("node", "set_key"), "set_key")
    sizes = store(members.groupBy("component").agg(
        F.count("*").alias("members"), (1 + F.floor(F.sum("n_shingles") / GROUP_BLOCK)).alias("blocks")), "group-sizes")
    members = members.join(sizes, "component").select(
        F.col("sample.doc_id").alias("sample_id"), F.col("sample.content").alias("content"), "set_key",
        F.col("component").alias("group_id"), "members", "blocks")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("content"))
    full = (texts.join(members, texts["doc_id"].eqNullSafe(members["sample_id"])
                       & (texts["content"] == members["content"]))
            .select("group_id", "members", "blocks", "set_key", F.col("text").alias("content")))

    def compare(texts: pd.Series) -> Alike:
        found = [shingle_set(text, words) for text in texts]
        sizes = np.array([len(x) for x in found])
        shingles = np.unique(np.concatenate(found), return_inverse=True)[1]
        starts = np.concatenate(([0], np.cumsum(sizes)))
        marked = np.zeros(shingles.max() + 1, bool)

        def alike(i: int, left: np.ndarray) -> np.ndarray:
            marked[shingles[starts[i]:starts[i + 1]]] = True
            lengths = sizes[left]
            ends = np.cumsum(lengths)
            at = np.arange(ends[-1]) + np.repeat(starts[left] - (ends - lengths), lengths)
            shared = np.add.reduceat(marked[shingles[at]].astype(np.int64), ends - lengths)
            marked[shingles[starts[i]:starts[i + 1]]] = False
            return 100 * shared >= percent * (lengths + sizes[i] - shared)

        return alike

    return _linked(full, compare, not sizes.where("blocks > 1").isEmpty())
