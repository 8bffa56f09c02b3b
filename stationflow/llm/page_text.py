"""Main texts of web pages, by wrappers learned from the pages of one host.

A page is read as a stream of block tags and texts.  The pages of a host are aligned with the host's
wrapper, a regular expression without alternatives: what some pages lack becomes optional, what comes
again becomes a repeated group, and texts that differ become slots.  The wrapper then tells which part
of the pages holds the article, and which texts are the same on all of them.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stationflow.llm.tables import brought_together, store

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([a-z][a-z0-9-]*)((?:[^<>\"']|\"[^\"<]*\"|'[^'<]*')*+|[^<>]*)>|<[!?][^>]*>|[^<]+|<", re.S | re.I)
_HINTS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Tags that start a new block.  All others stand inside a text.
_BLOCKS = set("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search section select
    summary table tbody td tfoot th thead tr ul""".split())
#: Blocks that also end where one of these starts; a paragraph ends at any block.
_ENDS_AT = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th tr", "th": "td th tr", "option": "option"}
#: Blocks that can hold a whole article.
_CONTAINERS = set("html body div section article main center table tbody tr td".split())
#: Blocks that are no part of an article, by their tag or by a word of their class, id or role.
_ASIDE_TAGS = set("nav footer aside form menu dialog button select fieldset head search".split())
_ASIDE_WORDS = set("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice notices pagination
    popup promo promoted related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split())
#: A text belongs to the host, not to a page, once it stands beside this many different articles.
_ARTICLES = 3
#: Blocks nested deeper only separate texts.
_DEEPEST = 50


@dataclass
class Text:
    """A text of a page: the blocks around it, from the outermost, and how many characters are links."""

    path: str
    text: str
    linked: int


def read_page(page: str | None) -> tuple[list[Text], list[tuple[str, list[str]]]]:
    """The texts of a page in order, and every block's path with the blocks and texts (``#``) inside it."""
    texts: list[Text] = []
    closed: list[tuple[str, list[str]]] = []
    # Open blocks: tag, path, contents.
    stack: list[tuple[str, str, list[str]]] = [("", "", [])]
    pieces: list[str] = []
    linked, in_link = 0, False

    def close(above: int) -> None:
        while len(stack) > above:
            closed.append(stack.pop()[1:])

    for token in _TOKEN.finditer((page or "") + "<hr>"):
        raw, tag = token.group(), (token.group(3) or "").lower()
        if not tag:
            if raw[0] != "<" or raw == "<":
                pieces.append(raw)
                linked += len(raw) * in_link
        elif tag not in _BLOCKS:
            if tag == "a":
                in_link = not token.group(2)
            elif tag == "br":
                pieces.append(" ")
        else:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                texts.append(Text(stack[-1][1], text, linked))
                stack[-1][2].append("#")
            pieces, linked, in_link = [], 0, False
            if token.group(2):
                close(next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), len(stack)))
                continue
            while stack[-1][0] == "p" or tag in _ENDS_AT.get(stack[-1][0], "").split():
                close(len(stack) - 1)
            if tag != "hr" and len(stack) <= _DEEPEST:
                label = _label(tag, token.group(4))
                stack[-1][2].append(label)
                stack.append((tag, f"{stack[-1][1]}>{label}", []))
    close(0)
    return texts, closed


def _label(tag: str, attributes: str) -> str:
    """A tag with the words of its class, id and role, without the numbers that differ from page to page."""
    words = [w.lower() for hint in _HINTS.finditer(attributes) for w in _WORD.findall(hint[1] or hint[2] or hint[3] or "")]
    return ".".join([tag, *dict.fromkeys(words)])


@dataclass
class Part:
    """What a wrapper knows of one path: the order of its contents, how often each was there, and its texts."""

    seen: int = 0
    #: Groups of labels in order; a group with True repeats, each label being optional in it.
    order: list[tuple[list[str], bool]] = field(default_factory=list)
    within: dict[str, int] = field(default_factory=dict)
    chars: int = 0
    linked: int = 0
    #: The text's hash while all pages agree on it, and up to three articles it stood beside.
    same: int | None = None
    articles: list[int] = field(default_factory=list)

    def align(self, labels: list[str]) -> None:
        """Widen the expression so that it also matches this sequence."""
        at = -1
        for label in labels:
            found = next((i for i, (group, _) in enumerate(self.order) if label in group), None)
            if found is None:
                at += 1
                self.order.insert(at, ([label], False))
            elif found > at:
                at = found
            else:
                self.order[found:at + 1] = [([x for group, _ in self.order[found:at + 1] for x in group], True)]
                at = found

    def add_text(self, chars: int, linked: int, same: int | None, articles: list[int]) -> None:
        self.same = same if not self.chars or self.same == same else None
        self.chars, self.linked = self.chars + chars, self.linked + linked
        self.articles = sorted({*self.articles, *articles})[:_ARTICLES]


class Wrapper:
    """The expression that all pages of a host match, as one part for every path."""

    def __init__(self, parts: dict[str, Part] | None = None):
        self.parts = parts or {}

    def add_page(self, page: str | None) -> None:
        texts, closed = read_page(page)
        for path, labels in closed:
            part = self.parts.setdefault(path, Part())
            part.seen += 1
            part.align(labels)
            for label in set(labels):
                part.within[label] = part.within.get(label, 0) + 1
        article = _hash(max((t.text for t in texts), key=len, default=""))
        for t in texts:
            self.parts[t.path].add_text(len(t.text), t.linked, _hash(t.text), [article])

    def add(self, other: Wrapper) -> None:
        for path, new in other.parts.items():
            part = self.parts.setdefault(path, Part())
            part.align([x for group, repeated in new.order for x in group * (1 + repeated)])
            part.seen += new.seen
            part.within = dict(Counter(part.within) + Counter(new.within))
            if new.chars:
                part.add_text(new.chars, new.linked, new.same, new.articles)

    def expression(self, path: str = "") -> str:
        """The wrapper as a regular expression over tags and texts (``#``)."""
        part, found = self.parts[path], ""
        for group, repeated in part.order:
            inner = [re.escape("#") if x == "#" else f"<{re.escape(x)}>{self.expression(f'{path}>{x}')}</>" for x in group]
            if repeated:
                found += "(?:" + "".join(f"(?:{x})?" if len(group) > 1 else x for x in inner) + ")+"
            else:
                found += f"(?:{inner[0]})"
            found += "?" if max(part.within[x] for x in group) < part.seen else ""
        return found

    def article(self) -> tuple[str, list[str]]:
        """The path of the article, and paths whose texts belong to the host: menus of links, and fixed texts outside an article tag."""
        fixed = [path for path, part in sorted(self.parts.items()) if part.chars and
                 (2 * part.linked > part.chars or part.same is not None and len(part.articles) == _ARTICLES
                  and not re.search(r">(article|main)\b", path))]
        size: Counter[str] = Counter()
        for path, part in self.parts.items():
            if part.chars and path not in fixed and not is_aside(path):
                labels = path.split(">")
                for i in range(1, len(labels) + 1):
                    size[">".join(labels[:i])] += part.chars
        path = ""
        while True:
            inner = [x for group, repeated in self.parts[path].order for x in group if not repeated and x.split(".")[0] in _CONTAINERS and size[f"{path}>{x}"]]
            named = [x for x in inner if x.split(".")[0] in ("article", "main")]
            chosen = named if len(named) == 1 else [x for x in inner if 2 * size[f"{path}>{x}"] > size[path]]
            if not chosen:
                return path, fixed
            path = f"{path}>{chosen[0]}"

    def to_json(self) -> str:
        return json.dumps({path: asdict(part) for path, part in self.parts.items()})

    @staticmethod
    def from_json(text: str) -> Wrapper:
        return Wrapper({path: Part(**part) for path, part in json.loads(text).items()})


def is_aside(path: str) -> bool:
    """Whether a block around a text says that it is a menu, an advert, a comment or the like."""
    above = set()
    for label in path.split(">")[1:]:
        tag, *words = label.split(".")
        # Classes of whole pages and articles also name their topics and settings.
        if tag in _ASIDE_TAGS or not _ASIDE_WORDS.isdisjoint(words) and tag not in ("html", "body", "main", "article"):
            return True
        if tag == "article" and not {"comment", "reply"}.isdisjoint(words):
            return True
        if (tag == "header" or "header" in words) and above.isdisjoint(("article", "main")):
            return True
        above.add(tag)
    return False


def main_text(page: str | None, article: str, fixed: list[str]) -> str:
    """The texts of a page that stand in its article, with first-level headings above it, joined by spaces."""
    return " ".join(t.text for t in read_page(page)[0] if t.path not in fixed and not is_aside(t.path) and
                    (f"{t.path}>".startswith(f"{article}>") or t.path.rsplit(">", 1)[-1].split(".")[0] == "h1"))


def wrappers(pages: DataFrame) -> DataFrame:
    """``(host, wrapper)`` for ``pages(host, html)``, the wrapper as JSON.

    Every task joins the pages of a batch first, so that a host sends a few wrappers and no pages.
    Those of a host are joined in up to 64 parts and then into one.
    """
    part = F.pmod(F.xxhash64("wrapper"), F.lit(64)).alias("part")
    learned = pages.mapInPandas(_learn, "host string, wrapper string").select("host", part, "wrapper")
    joined = brought_together(learned, ["host", "part"]).mapInPandas(_join, "host string, wrapper string")
    return brought_together(joined, ["host"]).mapInPandas(_join, "host string, wrapper string")


def page_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` with the main text of every page of ``pages(page_id, url, html)``.

    The texts of blocks in and above the article are joined by spaces, each with its character
    references decoded and its white space collapsed.  Left out are blocks that are menus, headers,
    footers, adverts, forms, notices or comments by name, menus of links, and, outside an article tag, texts
    that the host repeats beside three or more different articles.  NULL or empty pages and those without an article give an
    empty text.  Pages without a host in their URL are taken as one host.  Repeated rows stay.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"://([^/?#]*)", 1), F.lit("")))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    # A stored table has a known size: a small one is sent to the pages, which then needn't be shuffled.
    plans = store(wrappers(rows.select("host", "html")).select("host", _plan("wrapper").alias("plan")), "page-plans")
    return rows.join(plans, "host", "left").select("page_id", "url", _extract("html", "plan").alias("text"))


@F.pandas_udf(StringType())
def _plan(wrapper: pd.Series) -> pd.Series:
    return wrapper.map(lambda w: json.dumps(Wrapper.from_json(w).article()))


@F.pandas_udf(StringType())
def _extract(page: pd.Series, plan: pd.Series) -> pd.Series:
    return pd.Series([main_text(p, *json.loads(how)) for p, how in zip(page, plan)], dtype=object)


def _learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found: dict[str, Wrapper] = {}
        for host, page in zip(batch["host"], batch["html"]):
            found.setdefault(host, Wrapper()).add_page(page)
        yield pd.DataFrame({"host": list(found), "wrapper": [w.to_json() for w in found.values()]})


def _join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One wrapper for every run of rows with the same host."""
    host, joined = None, None
    for batch in batches:
        for new, text in zip(batch["host"], batch["wrapper"]):
            wrapper = Wrapper.from_json(text)
            if new == host:
                joined.add(wrapper)
                continue
            if joined:
                yield pd.DataFrame({"host": [host], "wrapper": [joined.to_json()]})
            host, joined = new, wrapper
    if joined:
        yield pd.DataFrame({"host": [host], "wrapper": [joined.to_json()]})


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass"))
