"""Token alignment between two tokenizers.

Both tokenizers cut the same bytes, each in its own way.  Where tokens of both end at the same byte
and the next ones start with a space, a document falls into windows of a word or so.  The same windows
come again and again, so a task aligns each once and then looks it up by its token ids.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.tables import store

#: How a byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LONG_BLANK = re.compile(r"\s{10000}")
#: Short texts are aligned together, up to this many characters.
_TOGETHER = 1 << 20
#: A task forgets its windows once they hold this many tokens.
_REMEMBERED = 5 << 20
_TOKENS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pair array<long>, times array<int>"


class ByteTokens:
    """A byte-level BPE vocabulary (a JSON file for the ``tokenizers`` library)."""

    def __init__(self, file: bytes):
        model = json.loads(file)["model"]
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        ids = {bytes(byte[c] for c in entry): i for entry, i in model["vocab"].items()}
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the vocabulary must follow the order of its merges")
        self.tokens = [token for token, _ in sorted(ids.items(), key=lambda entry: entry[1])]
        self._fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={})
        self._steady = tokenizers.Tokenizer.from_str(file.decode())
        self._steady.encode_special_tokens = True

    def encode(self, text: str) -> list[int]:
        """The ids of a text after a space.  The fast encoder fails on very long blanks, the other one doesn't."""
        if _LONG_BLANK.search(text):
            return self._steady.encode(" " + text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(" " + text)


class PieceTokens:
    """A piece vocabulary with byte fallback (a ``sentencepiece`` model), which puts a space before a text itself."""

    def __init__(self, file: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=file)
        ids = range(self._model.get_piece_size())
        self.tokens = [bytes([int(piece[3:-1], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
                       for i, piece in zip(ids, self._model.id_to_piece(list(ids)))]

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text, num_threads=1)


class Windows:
    """Aligned windows by their token ids: the groups as text, and the overlapping token pairs.

    ``numbers`` has every window's number under its two tuples of ids, each packed into 4 bytes an id.
    """

    def __init__(self, first: list[bytes], second: list[bytes]):
        self._first, self._second = list(map(len, first)), list(map(len, second))
        self.numbers: dict[tuple[bytes, bytes], int] = {}
        self.groups: list[str] = []
        self.n_groups, self.starts, self.pairs = array("q"), array("q", [0]), array("q")
        self.size = 0

    def add(self, window: tuple[bytes, bytes]) -> int:
        """The number of a new window, which is aligned here."""
        a, b = (memoryview(ids).cast("I").tolist() for ids in window)
        self._align(a, b)
        self.size += len(a) + len(b)
        self.numbers[window] = len(self.groups) - 1
        return len(self.groups) - 1

    def _align(self, a: list[int], b: list[int]) -> None:
        groups, i, j, from_i, from_j, end_a, end_b = [], 0, 0, 0, 0, self._first[a[0]], self._second[b[0]]
        n_second, link = len(self._second), self.pairs.append
        while True:
            link(a[i] * n_second + b[j])
            if end_a < end_b:
                i += 1
                end_a += self._first[a[i]]
            elif end_b < end_a:
                j += 1
                end_b += self._second[b[j]]
            else:
                i, j = i + 1, j + 1
                groups.append(f"{a[from_i]}|{b[from_j]}" if i == from_i + 1 and j == from_j + 1 else
                              ",".join(map(str, a[from_i:i])) + "|" + ",".join(map(str, b[from_j:j])))
                if i == len(a):
                    break
                from_i, from_j = i, j
                end_a += self._first[a[i]]
                end_b += self._second[b[j]]
        self.groups.append(";".join(groups))
        self.n_groups.append(len(groups))
        self.starts.append(len(self.pairs))


class Aligner:
    """Aligns texts, with the windows of earlier ones at hand."""

    def __init__(self, byte_file: bytes, piece_file: bytes):
        self.first, self.second = ByteTokens(byte_file), PieceTokens(piece_file)
        self._lengths = [np.array(list(map(len, t.tokens))) for t in (self.first, self.second)]
        self._spaced = [np.array([token[:1] == b" " for token in t.tokens]) for t in (self.first, self.second)]
        self._windows = Windows(self.first.tokens, self.second.tokens)

    def align(self, texts: list[str | None]) -> list[tuple]:
        """For every text: numbers of tokens, groups and links, the groups' hash, its distinct pairs and how often each is linked."""
        if self._windows.size > _REMEMBERED:
            self._windows = Windows(self.first.tokens, self.second.tokens)
        seen, rows, known = self._windows, [(0, 0, 0, 0, "", [], [])] * len(texts), []
        for at, text in enumerate(texts):
            a, b = (self.first.encode(text), self.second.encode(text)) if text else ([], [])
            whole = (" " + text).encode() if text else None
            if whole == b"".join(map(self.first.tokens.__getitem__, a)) == b"".join(map(self.second.tokens.__getitem__, b)):
                known.append((at, a, b))
        if not known:
            return rows
        numbers, per_text = self._cut([a for _, a, _ in known], [b for _, _, b in known])
        n_groups, starts, pairs = np.array(seen.n_groups), np.array(seen.starts), np.array(seen.pairs)
        ends = np.cumsum(per_text)
        window = np.array(numbers)
        # One entry for every pair in every window of every text, then one for every pair of a text.
        size = starts[window + 1] - starts[window]
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        linked = pairs[np.repeat(starts[window], size) + within]
        links = np.add.reduceat(size, ends - per_text)
        base = len(self.first.tokens) * len(self.second.tokens)
        found, times = np.unique(np.repeat(np.arange(len(known)), links) * base + linked, return_counts=True)
        cuts = np.searchsorted(found, np.arange(len(known) + 1) * base)
        for i, (at, a, b) in enumerate(known):
            mine = numbers[ends[i] - per_text[i]:ends[i]]
            groups = hashlib.sha256(";".join(map(seen.groups.__getitem__, mine)).encode()).hexdigest()
            here = slice(cuts[i], cuts[i + 1])
            rows[at] = (len(a), len(b), int(n_groups[mine].sum()), int(links[i]), groups, found[here] % base, times[here])
        return rows

    def _cut(self, first: list[list[int]], second: list[list[int]]) -> tuple[list[int], np.ndarray]:
        """The numbers of the windows of all texts in order, and how many each text has."""
        (a, a_last), (b, _) = ((np.concatenate(ids), np.cumsum(list(map(len, ids))) - 1) for ids in (first, second))
        a_end, b_end = np.cumsum(self._lengths[0][a]), np.cumsum(self._lengths[1][b])
        b_at = np.searchsorted(b_end, a_end)
        spaced = np.append(self._spaced[0][a[1:]], True) & np.append(self._spaced[1][b[1:]], True)[b_at]
        spaced[a_last] = True
        a_stop = np.flatnonzero(spaced & (b_end[b_at] == a_end))
        b_stop = b_at[a_stop] + 1
        per_text = np.diff(np.searchsorted(a_stop, a_last, "right"), prepend=0)
        a_stop, b_stop = (4 * a_stop + 4).tolist(), (4 * b_stop).tolist()
        a, b = a.astype(np.uint32).tobytes(), b.astype(np.uint32).tobytes()
        numbers, known, add = [], self._windows.numbers.get, self._windows.add
        for i, k, j, m in zip([0, *a_stop], a_stop, [0, *b_stop], b_stop):
            window = a[i:k], b[j:m]
            number = known(window)
            numbers.append(add(window) if number is None else number)
        return numbers, per_text


def token_alignment(docs: DataFrame, byte_file: str, piece_file: str, broadcast_pairs: int = 500_000) -> DataFrame:
    """How the tokens of two tokenizers fall together in every text of ``docs(doc_id, text)``.

    ``byte_file`` is a byte-level vocabulary, which reads a text after a space, ``piece_file`` a piece
    model, which adds that space itself.  Both are read here and sent to the tasks.  Groups are the
    shortest stretches that end at the same byte in both; links are pairs of tokens that share bytes.
    A pair's count is the number of rows of ``docs`` that link it.  Per row come ``doc_id``, ``n_a`` and
    ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose count is the highest of their first
    token), ``count_sum`` (over links) and ``groups_sha256``.

    NULL and empty texts, and those that a tokenizer alters, have no tokens: zeros and an empty hash.
    Repeated rows count one by one.  The ``broadcast_pairs`` most frequent pairs are sent to all tasks;
    texts are shuffled, as pairs, for the remaining ones only.
    """
    files = []
    for path in (byte_file, piece_file):
        with open(path, "rb") as file:
            files.append(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(files)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for batch in batches:
            for part in _parts(batch):
                *numbers, pair, times = zip(*aligner.align(part.column("text").to_pylist()))
                offsets = np.cumsum([0, *map(len, pair)])
                lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(x), kind))
                         for x, kind in ((pair, pa.int64()), (times, pa.int32()))]
                counts = [pa.array(n, pa.int64()) for n in numbers[:4]]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *counts, pa.array(numbers[4], pa.string()), *lists],
                                                 ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pair", "times"])

    rows = store(docs.select("doc_id", "text").mapInArrow(aligned, f"doc_id {id_type}, {_TOKENS}")
                 .withColumn("row", F.monotonically_increasing_id()), "tokens")
    n_second = len(PieceTokens(files[1]).tokens)
    counts = store(_pair_counts(rows, n_second), "token-pairs")
    return _with_counts(rows, counts, broadcast_pairs)


def _pair_counts(rows: DataFrame, n_second: int) -> DataFrame:
    """``(pair, count, best)``: how many rows have a pair, and whether no pair of its first token has more."""
    counts = rows.select(F.explode("pair").alias("pair")).groupBy("pair").count()
    token = F.expr(f"pair div {n_second}")
    highest = counts.groupBy(token.alias("token")).agg(F.max("count").alias("highest"))
    return (counts.withColumn("token", token).join(highest, "token")
            .select("pair", "count", (F.col("count") == F.col("highest")).cast("int").alias("best")))


def _with_counts(rows: DataFrame, counts: DataFrame, broadcast_pairs: int) -> DataFrame:
    links = rows.select("row", F.explode(F.arrays_zip("pair", "times")).alias("link")).select("row", "link.*")
    common = F.broadcast(counts.orderBy(F.desc("count"), "pair").limit(broadcast_pairs))
    found = links.join(common, "pair")
    if counts.count() > broadcast_pairs:
        found = found.unionByName(links.join(common, "pair", "left_anti").join(counts, "pair"))
    sums = found.groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"),
                                    F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return (rows.drop("pair", "times").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in parts that are short enough to be aligned together."""
    first, size = 0, 0
    for at, text in enumerate(batch.column("text")):
        length = len(text.as_buffer() or b"")
        if at > first and size + length > _TOGETHER:
            yield batch.slice(first, at - first)
            first, size = at, 0
        size += length
    if first < len(batch):
        yield batch.slice(first)
