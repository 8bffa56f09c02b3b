"""Operators on documents, on small texts made up for the tests."""

import random
import re
from math import log

import pytest
from pyspark.sql import functions as F

from stationflow.llm import near_copies as near_copies_module
from stationflow.llm.benchmark_leaks import closest, leaks
from stationflow.llm.line_quality import good_documents, line_quality, text_counts
from stationflow.llm.mixing import mixed, plan
from stationflow.llm.near_copies import near_copies, without_near_copies
from stationflow.llm.personal_data import patterns, personal_data
from stationflow.llm.quality_model import fit, quality_score
from stationflow.llm.repeated_lines import repeated_lines, without_repeats, without_words

SCHEMA = "doc_id long, text string, source string, n_chars long"
ODD = [(None, None, None, 1), (7, None, "a", 1), (7, "", "a", 1), (None, "one two", "a", 1), (8, " \n\t\n", None, 1),
       (9, "same text", "a", 1), (9, "same text", "a", 1), (10, "x" * 100_000, "b", 1), (11, "word " * 30_000, "b", 1)]


def _words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "a", 0) for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("rows", [ODD, []])
def test_odd_and_no_rows(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"row": F.lit(1), "line": F.lit("x"), "content": F.lit(2), "_text": F.lit(3)})
    benchmark = spark.createDataFrame([(1, None), (None, "a b c d e f g")], "item_id long, text string")
    assert near_copies(docs).count() == len(rows)
    assert line_quality(docs).count() == len(rows)
    assert personal_data(docs).count() == len(rows)
    assert repeated_lines(docs).count() == 0
    assert leaks(docs, benchmark).count() == 0
    assert mixed(docs).select("doc_id", "text").distinct().count() == docs.select("doc_id", "text").distinct().count()
    assert set(good_documents(docs).columns) == set(without_repeats(docs).columns) == set(docs.columns)
    model = fit(docs, docs.select("doc_id", F.lit(None).cast("int").alias("label")))
    assert all(r[0] == 0.5 for r in docs.select(quality_score(model, docs)).collect())


def _edited(rng: random.Random, seed: int, copies: int, most: int) -> list[str]:
    """Copies of one text with up to ``most`` words changed."""
    texts = []
    for _ in range(copies):
        copy = _words(seed, 120).split()
        for at in rng.sample(range(120), rng.randint(0, most)):
            copy[at] = rng.choice(["changed", "other", "new"])
        texts.append(" ".join(copy))
    return texts


def _groups(texts: list[str]) -> dict[int, int]:
    """The smallest position that each text is linked with, over any number of links."""
    sets = [{tuple(t.split()[i:i + 5]) for i in range(116)} for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return dict(enumerate(group))


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [t for seed in range(25) for t in _edited(rng, seed, 4, 6)]
    got = {r["doc_id"]: r["component_id"] for r in near_copies(_docs(spark, texts)).collect()}
    assert got == _groups(texts)


def test_large_groups_of_near_copies_are_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(6)
    texts = [t for seed, copies in enumerate((150, 60, 3)) for t in _edited(rng, seed, copies, 9)]
    rng.shuffle(texts)
    moved = []
    together = near_copies_module.brought_together
    monkeypatch.setattr(near_copies_module, "brought_together", lambda df, keys: moved.append((df.count(), keys)) or together(df, keys))
    monkeypatch.setattr(near_copies_module, "LIST_BLOCK", 8)
    monkeypatch.setattr(near_copies_module, "GROUP_BLOCK", 1200)
    monkeypatch.setattr(near_copies_module, "VISITORS", 2)
    got = {r["doc_id"]: r["component_id"] for r in near_copies(_docs(spark, texts)).collect()}
    assert got == _groups(texts) and len(set(got.values())) > 3
    assert [keys[1:] for _, keys in moved] == 2 * [["block"], ["rest", "block"]]
    # With about 20 blocks to a group, every text would go to 20 tasks if all blocks met each other.
    assert moved[2][0] < 5 * len(texts)


def test_one_row_of_every_group_stays(spark):
    a, b, c, d = (_words(40 + i, 60) for i in range(4))
    near_a, near_b = f"{a} more", f"{b} more"
    rows = [(1, a), (1, a), (2, near_a), (3, b), (1, near_b), (None, c), (None, c), (None, d), (5, f"{d} more"), (None, None), (6, ""), (6, "")]
    docs = spark.createDataFrame([(i, t, "a", 0) for i, t in rows], SCHEMA)
    left = [(r["doc_id"], r["text"]) for r in without_near_copies(docs).collect()]
    assert sorted(left, key=str) == sorted([(1, a), (1, near_b), (None, c), (5, f"{d} more"), (None, None), (6, ""), (6, "")], key=str)
    texts = {b, near_b, f"{b} and"}
    one = spark.createDataFrame([(4, t, "a", 0) for t in texts], SCHEMA)
    assert [r["text"] for r in without_near_copies(one).collect()] == [one.orderBy(F.xxhash64("text")).first()["text"]]


def test_later_passages_go_and_first_ones_stay(spark):
    passage = "\n".join(_words(i, 20) for i in range(3))
    texts = [f"{_words(10, 30)}\n{passage}\n{_words(11, 30)}", f"{_words(12, 30)}\n{passage}", _words(13, 80),
             f"{_words(14, 15)}\n" + passage.split("\n")[0]]
    docs = _docs(spark, texts)
    assert {r["doc_id"]: (r["cut"], r["n_cut_words"]) for r in repeated_lines(docs).collect()} == {1: ([(30, 90)], 60)}
    left = {r["doc_id"]: r["text"] for r in without_repeats(docs).collect()}
    assert left == {0: texts[0], 1: _words(12, 30), 2: texts[2], 3: texts[3]}


def test_a_passage_inside_a_paragraph_goes(spark):
    passage = " ".join(_words(i, 15).capitalize() + "." for i in range(4))
    texts = [f"{_words(20, 20)}. {passage} {_words(21, 20)}", f"{_words(22, 20)}! {passage} {_words(23, 20)}\n"]
    left = {r["doc_id"]: r["text"] for r in without_repeats(_docs(spark, texts)).collect()}
    assert left == {0: texts[0], 1: f"{_words(22, 20)}! {_words(23, 20)}\n"}


def test_every_shared_run_goes_wherever_it_starts(spark):
    rng = random.Random(9)
    pool, texts = _words(30, 900).split(), []
    for seed in range(40):
        words = _words(100 + seed, 60).split()
        for _ in range(3):
            start = rng.randrange(800)
            words[rng.randrange(60):0] = pool[start:start + rng.randint(30, 90)]
        texts.append(" ".join(words + ["again"] * 70 * (seed % 9 == 0)))
    seen, cut = set(), {}
    for i, words in enumerate(map(str.split, texts)):
        windows = [tuple(words[at:at + 50]) for at in range(len(words) - 49)]
        if gone := {w for at, window in enumerate(windows) if window in seen for w in range(at, at + 50)}:
            cut[i] = sorted(gone)
        seen.update(windows)
    got = {r["doc_id"]: [w for part in r["cut"] for w in range(*part)] for r in repeated_lines(_docs(spark, texts)).collect()}
    assert len(cut) > 20 and got == cut


def test_line_ends_around_a_cut_stay():
    assert without_words("a b\nc d\n\ne f ", iter([(1, 2), (3, 4)])) == "a\nc\n\ne f "
    assert without_words(" a b c ", iter([(0, 1), (2, 3)])) == "b"


def test_boilerplate_goes_and_emptied_documents_are_rejected(spark):
    notice = "please accept all our cookies to go on reading here now"
    texts = [f"{notice}\n{_words(i, 40)}" for i in range(6)] + [f"{notice}\nthe end"]
    docs = _docs(spark, texts)
    found = {r["doc_id"]: r for r in line_quality(docs, max_documents=5).collect()}
    assert found[0]["n_cut_words"] == 0 and found[1]["n_cut_words"] == 11
    assert [found[i]["kept"] for i in range(7)] == [True] * 6 + [False]
    kept = {r["doc_id"]: r["text"] for r in good_documents(docs, max_documents=5).collect()}
    assert kept == {0: texts[0]} | {i: _words(i, 40) for i in range(1, 6)}


def test_a_line_is_judged_alike_at_every_size(spark):
    for size in (1000, 20_000):
        ids = spark.range(size)
        line = F.when(F.col("id") % 50 == 0, "shared by many").when(F.col("id") % 125 == 1, "and.").otherwise("")
        own = F.concat_ws(" ", *[F.concat(F.lit(f"w{i}x"), "id") for i in range(12)])
        docs = ids.select(F.col("id").alias("doc_id"), F.concat(own, F.lit("\n"), line).alias("text"), F.lit("a").alias("source"))
        cut = line_quality(docs).where("n_cut_words > 0").agg(F.count("*"), F.min(F.col("doc_id") % 50), F.max(F.col("doc_id") % 50)).first()
        assert tuple(cut) == (size // 50 - 1, 0, 0)


def test_text_counts():
    assert text_counts("a b c d e x a b c d e\n\na# <b>\na# <b>") == (15, 21, 6, 1, 10)


def test_edit_distance_equals_the_full_table():
    rng = random.Random(2)
    for _ in range(300):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, 70))) for _ in range(2))
        row, best = list(range(len(item) + 1)), (len(item), 0)
        for at, char in enumerate(text, 1):
            new = [0]
            for i in range(1, len(item) + 1):
                new.append(min(row[i] + 1, new[-1] + 1, row[i - 1] + (item[i - 1] != char)))
            row = new
            best = min(best, (row[-1], at))
        assert closest(item, text) == best


def test_changed_benchmark_items_are_found(spark):
    item = _words(1, 30)
    changed = item.replace(item[50:53], "zzz", 1)
    docs = _docs(spark, [_words(2, 100), f"{_words(3, 50)} {item.upper()}! {_words(4, 9)}", f"{changed} {_words(5, 9)}", item[:90]])
    benchmark = spark.createDataFrame([(4, item), (5, _words(6, 30))], "item_id long, text string")
    for block_chars in (1_000_000, 100):
        found = leaks(docs, benchmark, block_chars=block_chars).collect()
        assert sorted((r["doc_id"], r["item_id"], r["edits"]) for r in found) == [(1, 4, 0), (2, 4, 3)]


def test_short_and_unspaced_items_are_found(spark):
    unspaced = "".join(chr(0x4E00 + 7 * i) for i in range(40))
    texts = [f"... Four words right here! {_words(1, 9)}", "thefour words right here", "four words right there", f"{unspaced[:3]}{unspaced}。",
             unspaced[:20] + "一" + unspaced[21:], unspaced[5:12], "four words right hereby"]
    benchmark = spark.createDataFrame([(1, "Four words right here"), (2, unspaced), (3, unspaced[6:10]), (4, "?")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["edits"]) for r in leaks(_docs(spark, texts), benchmark).collect()}
    assert found == {(0, 1, 0), (3, 2, 0), (4, 2, 1), (3, 3, 0), (4, 3, 0), (5, 3, 0)}


def test_classifier_learns_and_generalises(spark):
    rows = [(_words(i, 50) + (" ###" * 10 if i % 2 else ""), 1 - i % 2) for i in range(300)]
    known = spark.createDataFrame([(i, *row) for i, row in enumerate(rows[:200])], "doc_id long, text string, label int")
    model = fit(known, known.select("doc_id", "label"))
    assert all((model.score(text) > 0.5) == (label == 1) for text, label in rows[200:])


def test_patterns_equal_plain_expressions():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices("a1.@-  ", k=30))
        assert [s[:2] for s in patterns(text) if s[2] == 0] == [m.span() for m in email.finditer(text)]
    assert patterns("a" * 300_000 + "1" * 300_000) == []


def test_numbers_side_by_side_are_added(spark):
    # Test numbers of card networks, not real cards.
    card, other = "4111111111111111", "5555555555554444"
    texts = [f"pay with {card} today"] * 30 + [f"pay with {other} today"] * 30 + [f"pay {card} {other} today"]
    last = personal_data(_docs(spark, texts)).where("doc_id = 60").first()
    assert (last["n_card"], last["n_added"], last["spans"]) == (0, 2, "card:4:20,card:21:37")


def test_mix_meets_its_targets(spark):
    sizes = {"large": 6400, "middle": 1600, "small": 100}
    sources = spark.createDataFrame(list(sizes.items()), "source string, words long")
    repeats = {r["source"]: r["repeats"] for r in plan(sources, 4.0, None, None).collect()}
    assert repeats["large"] == pytest.approx(1) and repeats["small"] == pytest.approx(4, rel=1e-3)
    weights = [r["weight"] for r in plan(sources, None, 0.9, None).collect()]
    assert sum(weights) == pytest.approx(1) and -sum(w * log(w) for w in weights) == pytest.approx(0.9, abs=1e-3)
    docs = spark.createDataFrame([(i, _words(i, 10), s, 0) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n // 10))], SCHEMA)
    counts = {r["source"]: r["count"] for r in mixed(docs).groupBy("source").count().collect()}
    assert counts["large"] == 640 and counts["small"] == pytest.approx(40, abs=1)


def test_a_low_entropy_is_met_and_an_impossible_budget_is_refused(spark):
    sources = spark.createDataFrame([("a", 5000), ("b", 3000), ("c", 2000)], "source string, words long")
    weights = [r["weight"] for r in plan(sources, None, 0.3, None).collect()]
    assert -sum(w * log(w) for w in weights) == pytest.approx(0.3, abs=1e-3)
    assert {r["repeats"] for r in plan(sources, 4.0, None, 40_000).collect()} == {4.0}
    with pytest.raises(ValueError):
        plan(sources, 4.0, None, 100_000)
    with pytest.raises(ValueError):
        plan(spark.createDataFrame([("a", 5), ("b", 5)], "source string, words long"), None, 0.3, None)


def test_every_block_holds_its_budget(spark):
    # Long documents stand beside short ones, so equal numbers of documents would not do.
    rows = [(i, "word " * (1 + 60 * (i % 7 == 0)), "ab"[i % 5 == 0], 0) for i in range(20_000)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"_source": F.lit(1), "_plan": F.lit(2)})
    read = mixed(docs, max_repeats=2.5, block_words=30_000)
    assert {"_source", "_plan"} < set(read.columns)
    blocks = {}
    for r in read.groupBy("block", "source").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("words")).collect():
        blocks.setdefault(r["source"], []).append(r["words"])
    for words in blocks.values():
        assert len(words) > 5 and max(words) - min(words) < 0.05 * max(words)


def test_clashing_names_survive_deduplication(spark):
    docs = _docs(spark, [_words(1, 30), _words(1, 30), _words(2, 30)]).withColumns({"_doc_id": F.lit(1), "_content": F.lit(2)})
    for kept in (without_near_copies(docs), without_repeats(docs), good_documents(docs)):
        assert set(kept.columns) == set(docs.columns)
    assert without_near_copies(docs).count() == 2 and without_near_copies(docs.limit(0)).count() == 0
