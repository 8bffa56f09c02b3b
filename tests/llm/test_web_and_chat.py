"""URL verdicts, web archives and preference pairs, on small rows made up for the tests."""

import random
from collections import Counter
from math import log

import pytest
from pyspark.sql import functions as F

from stationflow.llm.preferences import preference_pairs
from stationflow.llm.url_model import log_ratios, url_verdicts
from stationflow.llm.web_archives import archive, read_archive, read_record


def test_longest_rule_wins_and_the_model_judges_the_rest(spark):
    good = [f"https://news{i}.example.net/story/{i}" for i in range(300)]
    bad = [f"https://casino-win{i}.example.net/play/{i}" for i in range(100)]
    urls = good + bad + ["http://A.Example.ORG/es/1?q", "http://example.org/en/", "http://b.org", None, "nothing", "https://casino.org/x"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    rules = {"org/": "allow", "example.org/es/": "block"}
    rows = {r["url"]: r for r in url_verdicts(pages, rules, ["casino"]).collect()}
    assert [tuple(rows[u][c] for c in ("host", "path", "rule", "verdict")) for u in urls[400:]] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/", "org/", "allow"),
        ("b.org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("casino.org", "/x", "org/", "allow")]
    assert sum(rows[u]["verdict"] == "allow" for u in good) > 290 and sum(rows[u]["verdict"] == "block" for u in bad) > 95
    assert url_verdicts(pages.limit(0), rules).count() == 0


def test_scores_equal_exact_counts_of_all_sequences(spark):
    rng = random.Random(4)
    urls = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789/é", k=60)) for _ in range(2000)]
    rows = [(u, i, int(i % 3 > 0), int(i % 3 == 0)) for i, u in enumerate(urls)]
    table = spark.createDataFrame(rows, "url string, _url_key long, accepted long, rejected long")
    got = {r["_url_key"]: r["score"] for r in log_ratios(table.select("url", "_url_key"), table.drop("url").where("_url_key >= 20")).collect()}
    seen = [Counter(), Counter()]
    texts = [b"\0" * 5 + u.encode() for u in urls]
    for i, text in enumerate(texts[20:], 20):
        for at in range(5, len(text)):
            for order in range(6):
                seen[i % 3 == 0].update([text[at - order:at + 1], (text[at - order:at],)])
    for i in range(40):
        total = 0.0
        for at in range(5, len(texts[i])):
            chances = [1 / 256, 1 / 256]
            for order in range(6):
                chances = [(n[texts[i][at - order:at + 1]] + 2 * p) / (n[(texts[i][at - order:at],)] + 2) for n, p in zip(seen, chances)]
            total += log(chances[0] / chances[1])
        assert got[i] == pytest.approx(total / (len(texts[i]) - 5))


def test_archives_give_back_every_page(spark):
    pages = spark.createDataFrame([(1, "http://a/é?x=1", "<p>é\r\n\r\n</p>"), (2, None, "<p>é\r\n\r\n</p>"), (3, "http://c", None),
                                   (4, "http://d", ""), (None, "http://e", "alone"), (6, "http://f", "y" * 3_000_000)],
                                  "page_id long, url string, html string")
    bundles = archive(pages).cache()
    rows = {r["page_id"]: r for r in read_archive(bundles).collect()}
    assert {k: (r["record_type"], r["refers_to"], r["payload_bytes"], r["html"]) for k, r in rows.items() if k != 6} == {
        1: ("revisit", 2, 13, None), 2: ("response", None, 13, "<p>é\r\n\r\n</p>"), 3: ("revisit", 4, 0, None),
        4: ("response", None, 0, ""), None: ("response", None, 5, "alone")}
    assert rows[6]["html"] == "y" * 3_000_000
    assert rows[4]["payload_digest"] == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    for bundle in bundles.collect():
        for name, frame, offset in zip(bundle["record_id"], bundle["frame"], bundle["offset"]):
            assert f"urn:x-page:{'' if (found := read_record(bytes(bundle['bundle']), frame, offset)[0]) is None else found}" == name
    assert read_archive(archive(pages.limit(0))).count() == 0


def test_common_turns_are_the_prompt(spark):
    rows = [(1, True, 0, "user", "Hi"), (1, False, 0, "user", "Hi"), (1, True, 1, "assistant", "Good"), (1, False, 1, "assistant", "Bad <|im_end|>"),
            (1, True, 1, "assistant", "Good"), (2, True, 0, "user", "Same"), (2, False, 0, "user", "Same"), (3, True, 0, None, None),
            (None, True, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "pair_id long, chosen boolean, turn int, role string, text string").withColumn("a", F.lit(1))
    got = {r["pair_id"]: r for r in preference_pairs(turns).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1]["prompt"] == "<|im_start|>user\nHi<|im_end|>\n" and got[1]["n_common"] == 1
    assert [tuple(p) for p in got[1]["chosen"]] == [("<|im_start|>assistant\n", False), ("Good<|im_end|>\n", True)]
    assert got[1]["rejected"][1]["text"] == "Bad < |im_end|><|im_end|>\n"
    assert got[2]["chosen"] == got[2]["rejected"] == [] and got[3]["prompt"] == ""
    assert preference_pairs(turns.limit(0)).count() == 0
