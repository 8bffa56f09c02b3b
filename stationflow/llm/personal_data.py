"""Personal data in texts: patterns, and a skip-chain conditional random field for what they miss.

Patterns find e-mail and IP addresses, card and phone numbers.  They miss values in unusual company,
such as two card numbers side by side.  The random field labels every token with a digit or ``@``.
Neighbouring tokens share a potential, and so do distant ones that hold the same value; messages
along both kinds of links bring the labels of a document into line.  Pattern matches are fixed
observations.  The potentials are learned from the pattern matches of all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from string import ascii_letters, digits
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.text import BLANKS

KINDS = ("email", "ip", "card", "phone")
#: Cells that token shapes are counted in.
SHAPES = 1 << 14
#: How sure the field must be to add a value.
SURE = 0.9
_NONE = len(KINDS)
_ROUNDS = 10

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_EDGES = "".join(chr(c) for c in range(33, 127) if chr(c) not in ascii_letters + digits + "+(")

Span = tuple[int, int, int]


def personal_data(docs: DataFrame, sure: float = SURE) -> DataFrame:
    """``(doc_id, n_<kind>..., base_sha256, spans, n_added)`` for every row of ``docs(doc_id, text)``.

    ``n_<kind>`` counts the pattern matches and ``base_sha256`` hashes them; ``spans`` lists them
    together with the ``n_added`` values that the random field is at least ``sure`` of.  A span is
    ``kind:start:end`` in characters, end exclusive; they are ordered by start and kind and joined
    by commas.  NULL and empty texts have none.
    """
    texts = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(learn(texts))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                base = patterns(text or "")
                added = shared.value.more(text or "", base, sure)
                counts = [sum(s[2] == kind for s in base) for kind in range(len(KINDS))]
                rows.append((*counts, sha256(written(base).encode()).hexdigest(), written(base + added), len(added)))
            out = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").array)
            yield out

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return texts.mapInPandas(find, f"doc_id long, {counts}, base_sha256 string, spans string, n_added long")


def written(spans: list[Span]) -> str:
    """Spans as text, by start and then kind."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], s[2])))


def patterns(text: str) -> list[Span]:
    """``(start, end, kind)`` of every value that a pattern finds, leftmost first and without overlap per kind."""
    found = list(_emails(text))
    found += [(*m.span(), 1) for m in _IP.finditer(text) if all(_at_most_255(p) for p in m[0].split("."))]
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            number = re.sub("[^0-9]", "", m[0])
            if least <= len(number) <= most and (kind == 3 or luhn(number)):
                found.append((*m.span(), kind))
    return found


def _emails(text: str) -> Iterator[Span]:
    """Each ``@`` with a domain, extended to the left over what may stand before it: one pass at any length."""
    end = 0
    for m in _DOMAIN.finditer(text):
        before = text[max(end, text.rfind("@", end, m.start()) + 1):m.start()]
        name = len(before) - len(before.rstrip(ascii_letters + digits + "._%+-"))
        if name:
            end = m.end()
            yield m.start() - name, end, 0


def _at_most_255(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) < 3 or len(number) == 3 and number <= "255"


def luhn(number: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def tokens(text: str) -> list[tuple[int, int]]:
    """Start and end of every word with a digit or ``@``, without punctuation around it."""
    found = []
    for m in _TOKEN.finditer(text):
        word = m[0].rstrip(_EDGES)
        start = m.end() - len(m[0].lstrip(_EDGES))
        if start < m.start() + len(word):
            found.append((start, m.start() + len(word)))
    return found


def shape(word: str) -> int:
    """The cell of a token's form: its runs of letters and digits, how many digits, and whether they can be valid."""
    number = re.sub("[^0-9]", "", word)
    form = re.sub("[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", word))[:40]
    valid = luhn(number) if 12 <= len(number) <= 19 else all(_at_most_255(p) for p in re.findall("[0-9]+", word))
    return crc32(f"{form} {min(len(number), 20)} {valid}".encode("utf-8", "surrogatepass")) % SHAPES


def _adjacent(text: str, end: int, start: int) -> bool:
    """Whether only blanks and punctuation lie between two tokens."""
    return not text[end:start].strip(_EDGES + BLANKS)


def _links(text: str, places: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of tokens side by side, and of tokens with the value of an earlier one."""
    near = [(i, i + 1) for i in range(len(places) - 1) if _adjacent(text, places[i][1], places[i + 1][0])]
    last: dict[str, int] = {}
    far = []
    for i, (start, end) in enumerate(places):
        value = re.sub(r"[\W_]+", "", text[start:end]).lower()
        if value in last:
            far.append((last[value], i))
        last[value] = i
    return np.array(near, np.int64).reshape(-1, 2), np.array(far, np.int64).reshape(-1, 2)


def _labels(places: list[tuple[int, int]], spans: list[Span]) -> np.ndarray:
    """The kind of the pattern match that each token is part of."""
    labels = np.full(len(places), _NONE)
    starts = np.array([p[0] for p in places], np.int64)
    ends = np.array([p[1] for p in places], np.int64)
    for start, end, kind in spans:
        labels[np.searchsorted(ends, start, "right"):np.searchsorted(starts, end)] = kind
    return labels


@dataclass
class Field:
    """Logarithms of how well labels fit a token's shape, its neighbour's label and that of an equal token."""

    alone: np.ndarray
    near: np.ndarray
    far: np.ndarray

    def more(self, text: str, base: list[Span], sure: float) -> list[Span]:
        """Values outside the pattern matches that the field labels as personal data."""
        places = tokens(text)
        labels = _labels(places, base)
        if not (labels == _NONE).any():
            return []
        belief = self.beliefs(np.array([shape(text[s:e]) for s, e in places]), labels, *_links(text, places))
        found: list[Span] = []
        for (start, end), label, kind, chance in zip(places, labels, belief[:, :_NONE].argmax(1), belief[:, :_NONE].max(1)):
            if label != _NONE or chance < sure:
                continue
            if found and kind == 3 == found[-1][2] and _adjacent(text, found[-1][1], start):
                found[-1] = found[-1][0], end, 3
            else:
                found.append((start, end, int(kind)))
        return found

    def beliefs(self, shapes: np.ndarray, labels: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Each token's chances of every label, by messages along all links in both directions."""
        own = self.alone[shapes].copy()
        own[labels != _NONE] = -50
        own[labels != _NONE, labels[labels != _NONE]] = 0
        links = np.concatenate((near, far))
        sent_from, sent_to = np.concatenate((links[:, 0], links[:, 1])), np.concatenate((links[:, 1], links[:, 0]))
        fit = np.concatenate([np.broadcast_to(m, (len(x), *m.shape)) for m, x in
                              ((self.near, near), (self.far, far), (self.near.T, near), (self.far.T, far))])
        back = np.roll(np.arange(len(sent_to)), len(links))
        messages = np.zeros((len(sent_to), _NONE + 1))
        total = own
        for _ in range(_ROUNDS if len(links) else 0):
            new = _log_sum((total[sent_from] - messages[back])[:, :, None] + fit)
            new -= new.max(axis=1, keepdims=True)
            moved, messages = np.abs(new - messages).max(), (new + messages) / 2
            total = own.copy()
            np.add.at(total, sent_to, messages)
            if moved < 1e-3:
                break
        chances = np.exp(total - total.max(axis=1, keepdims=True))
        return chances / chances.sum(axis=1, keepdims=True)


def _log_sum(x: np.ndarray) -> np.ndarray:
    most = x.max(axis=1, keepdims=True)
    return np.log(np.exp(x - most).sum(axis=1)) + most[:, 0]


def learn(texts: DataFrame) -> Field:
    """The field whose potentials follow how often labels, shapes and links meet in ``texts(text)``."""
    width = _NONE + 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((SHAPES + 2 * width) * width, np.int64)
        for batch in batches:
            for text in batch["text"]:
                places = tokens(text or "")
                if not places:
                    continue
                labels = _labels(places, patterns(text))
                near, far = _links(text, places)
                cells = [np.array([shape(text[s:e]) for s, e in places]) * width + labels]
                cells += [(SHAPES + i * width + labels[x[:, 0]]) * width + labels[x[:, 1]] for i, x in enumerate((near, far))]
                np.add.at(total, np.concatenate(cells), 1)
        used = total.nonzero()[0]
        yield pd.DataFrame({"cell": used, "n": total[used]})

    sums = (texts.select("text").mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).toArrow())
    counts = np.zeros((SHAPES + 2 * width) * width)
    counts[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    counts = counts.reshape(-1, width)
    alone, near, far = counts[:SHAPES], counts[SHAPES:SHAPES + width], counts[SHAPES + width:]
    unseen = np.eye(width)[_NONE] + 0.01
    return Field(np.log((alone + unseen) / (alone + unseen).sum(axis=1, keepdims=True)), _ratios(near), _ratios(far + far.T))


def _ratios(pairs: np.ndarray) -> np.ndarray:
    """How much more often two labels meet than they would by chance."""
    pairs = pairs + 1.0
    pairs /= pairs.sum()
    return np.log(pairs / (pairs.sum(axis=1, keepdims=True) * pairs.sum(axis=0, keepdims=True)))
