"""Token alignment, clustering and page texts against plain Python, on rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationflow.llm.clustering import clusters
from stationflow.llm.page_text import Wrapper, main_text, page_texts, read_page
from stationflow.llm.token_alignment import Aligner, token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(texts, first, second):
    """Every row's figures, from the bytes that each token covers."""
    byte_ids, pieces = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    byte_ids.encode_special_tokens = True
    rows, counts = [], Counter()
    for text in texts:
        a = byte_ids.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        spans = []
        for ids, tokens in ((a, first), (b, second)):
            ends = np.cumsum([len(tokens[i]) for i in ids]).tolist()
            spans.append([(e - len(tokens[i]), e, i) for i, e in zip(ids, ends)])
        if not text or any(b"".join(tokens[i] for i in ids) != f" {text}".encode() for ids, tokens in ((a, first), (b, second))):
            rows.append(None)
            continue
        links = [(x, y) for s, e, x in spans[0] for t, u, y in spans[1] if s < u and t < e]
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = ["|".join(",".join(str(i) for s, _, i in side if low <= s < high) for side in spans)
                  for low, high in zip([0, *cuts], cuts)]
        counts.update(set(links))
        rows.append((len(a), len(b), links, groups))
    highest = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    return [(0, 0, 0, 0, 0, 0, "") if row is None else
            (row[0], row[1], len(row[3]), len(row[2]), sum(counts[x] == highest[x[0]] for x in row[2]), sum(counts[x] for x in row[2]),
             hashlib.sha256(";".join(row[3]).encode()).hexdigest()) for row in rows]


def test_alignment_equals_byte_spans(spark):
    rng = random.Random(5)
    parts = ["the", " ", "  ", "\n", "weather", "Überraschung", "naïve", "天气", "🌦️", "1234", "<|endoftext|>", "<s>", " ", "don't", "abcdefgh", "\t", "É"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(80)] + [None, "", " ", "a▁b", "x", "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("row", F.lit(1)).withColumn("pair", F.lit(1))
    aligner = Aligner(*(open(path, "rb").read() for path in FILES))
    want = plain_alignment(texts, aligner.first.tokens, aligner.second.tokens)
    # With two pairs sent to all tasks, nearly all counts come by the join for the others.
    for sent in (500_000, 2):
        got = {r[0]: tuple(r)[1:] for r in token_alignment(docs, *FILES, broadcast_pairs=sent).collect()}
        assert [got[i] for i in range(len(texts))] == want
    assert token_alignment(docs.limit(0), *FILES).count() == 0


def test_very_long_blanks_are_encoded():
    aligner = Aligner(*(open(path, "rb").read() for path in FILES))
    (n_a, n_b, n_groups, *_), = aligner.align([" " * 400_000 + "end"])
    assert n_a > 300_000 and n_b > 20_000 and n_groups > 1


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(3)
    centers = rng.normal(0, 1, (12, 64))
    vectors = [(i, (centers[i % 12] * (i % 5 > 0) + rng.normal(0, 0.2, 64)).tolist()) for i in range(600)]
    odd = [(900, None), (901, [0.5] * 63), (902, [float("nan")] * 64), (903, [float("inf")] * 64), (904, [None] * 64), (905, [])]
    table = spark.createDataFrame([*vectors, vectors[7], *odd], "vec_id long, embedding array<double>").withColumn("cluster", F.lit("x"))
    rows = clusters(table).collect()
    kept = sorted([*vectors, vectors[7]], key=lambda v: hashlib.sha256(f"1:{v[0]}".encode()).hexdigest())
    points = np.floor(64 * np.array([v for _, v in kept])).astype(int)
    centroids = points[:16].copy()
    for step in range(4):
        distance = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        for c in set(nearest.tolist()) if step < 3 else ():
            centroids[c] = points[nearest == c].sum(axis=0) // (nearest == c).sum()
    want = Counter((v[0], int(c), int(d)) for v, c, d in zip(kept, nearest, distance.min(axis=1)))
    assert Counter((r["vec_id"], r["cluster"], r["distance"]) for r in rows) == want
    assert all(r["centroid"] == centroids[r["cluster"]].tolist() and r["inertia"] == distance.min(axis=1).sum() for r in rows)
    # The bounds rule out most of the 16 centroids.
    assert sum(r["n_measured"] for r in rows) < 8 * len(rows)
    large = spark.createDataFrame([(None, [1e30] * 64), (None, [-1e30] * 64)], "vec_id long, embedding array<double>")
    assert [r["distance"] for r in clusters(large).collect()] == [0, 0]
    assert clusters(table.limit(0)).count() == 0


PAGE = """<html><head><title>t</title></head><body class="has-sidebar"><header>My site</header>{menu}<div class="x1">{advert}</div>
<div class="box"><h1>{title}</h1>{body}<div>Written by our team</div></div><div id="comments"><p>First!</p></div><footer>(c)</footer>"""


def made_up_pages():
    rng = random.Random(2)
    pages, texts = [], []
    for i in range(12):
        menu = '<div class="top"><a href="/a">Home</a> <a href="/b">News</a></div>' * (i % 3 > 0)
        parts = [" ".join(rng.choices(["rain", "sun", "wind", "&amp;", "snow"], k=30)) + f" {i}" for _ in range(1 + i % 4)]
        body = "".join(f"<h2>Part {i}{n}</h2><p>{p}<br>and <b>more</b>" for n, p in enumerate(parts))
        pages.append(PAGE.format(menu=menu, advert="Buy now", title=f"Day {i}", body=body))
        texts.append(" ".join([f"Day {i}", *(f"Part {i}{n} {p} and more" for n, p in enumerate(parts))]).replace("&amp;", "&"))
    return pages, texts


def test_articles_without_a_tag_of_their_own_are_found(spark):
    pages, texts = made_up_pages()
    rows = [(i, f"https://News.example.org/{i}", page) for i, page in enumerate(pages)]
    rows += [(20, None, None), (21, "http://b.example/", ""), (22, "http://b.example/x", "<p>a &lt; b"), (0, "https://news.example.org/0", pages[0]),
             (23, "http://c.example", "<nav>x</nav><article class='category-share'><p title='>'>One\n two</p><script>'<p>'</script><!-- <p>no --></article><form>f</form>")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(1)).withColumn("plan", F.lit(1))
    got = {r["page_id"]: r["text"] for r in page_texts(table.repartition(5)).collect()}
    assert [got[i] for i in range(12)] == texts
    assert [got[i] for i in (20, 21, 22, 23)] == ["", "", "a < b", "One two"]
    assert page_texts(table).count() == len(rows) and page_texts(table.limit(0)).count() == 0


def stream(page):
    """A page's tags and texts as the wrapper's expression writes them."""
    closed = iter(read_page(page)[1][::-1])

    def inside(path, labels):
        # Blocks are listed as they close, so the last one of a list comes first here.
        found = []
        for label in reversed(labels):
            found.append("#" if label == "#" else f"<{label}>{inside(*next(closed))}</>")
        return "".join(reversed(found))

    return inside(*next(closed))


def test_wrappers_match_every_page_in_any_order():
    pages, texts = made_up_pages()
    whole, halves = Wrapper(), [Wrapper(), Wrapper()]
    for i, page in enumerate(pages):
        whole.add_page(page)
        halves[i % 2].add_page(page)
    halves[1].add(Wrapper.from_json(halves[0].to_json()))
    assert whole.article() == halves[1].article()
    for wrapper in (whole, halves[1]):
        assert all(re.fullmatch(wrapper.expression(), stream(page)) for page in pages)
    assert main_text("<article>new</article>", *whole.article()) == ""
