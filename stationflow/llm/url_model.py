"""Allowing or blocking URLs: host and path rules first, a character language model for the rest.

Two variable-order Markov models, one of accepted and one of rejected URLs, give each character a
probability after up to ``ORDER`` preceding ones.  An unseen context falls back to the next
shorter one.  The counts are a table of all character sequences, which grows with the input.  A URL is blocked if the difference of the two log-likelihoods, per character, is
below a threshold that is calibrated on examples the models have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.tables import store
from stationflow.llm.text import any_of

ORDER = 5
#: Bits of a character in a sequence: a byte plus 1, or 0 before the start of the URL.
_BITS = 9
#: The weight of the shorter context, in observations.
SMOOTHING = 2.0
#: Words of a host name that mark examples of rejected URLs.
REJECTED_WORDS = ("ads", "adult", "bets", "betting", "casino", "loans", "pills", "poker", "porn", "xxx")


def url_verdicts(pages: DataFrame, rules: Mapping[str, str], rejected_words: Sequence[str] = REJECTED_WORDS) -> DataFrame:
    """``pages(url, ...)`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block).

    ``rules`` maps ``host/path`` to a verdict; a rule covers the host, its subdomains and all
    paths that start with its path, and the longest one wins.  URLs without a rule are judged by
    the models.  Those learn from all given URLs: hosts with one of ``rejected_words`` are the
    rejected examples, all other URLs that no rule blocks the accepted ones.  Without examples of both
    kinds nothing more is blocked.  A NULL url, or one without ``://``, has an empty host and path,
    scores 0 and is allowed.  Columns of ``pages`` with these names are replaced.
    """
    judged = with_rule(pages, rules)
    word = rf"(^|[.-])({'|'.join(rejected_words)})([.-]|$)"
    blocked = F.col("rule").isin([r for r, v in rules.items() if v == "block"])
    accepted = F.when(F.col("host").rlike(word), False).when(blocked, None).otherwise(True)
    examples = judged.select("url", accepted.alias("accepted"), (F.pmod(F.xxhash64("url"), F.lit(5)) == 0).alias("held_out"))
    examples = examples.where("accepted IS NOT NULL AND url IS NOT NULL")
    key = F.xxhash64("url").alias("_url_key")
    learned = examples.where("NOT held_out").groupBy(key).agg(F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"))
    scores = store(log_ratios(judged.select("url", key).where("url IS NOT NULL").dropDuplicates(["_url_key"]), learned), "url-scores")
    threshold = _threshold(examples.where("held_out").select("accepted", key).join(scores, "_url_key", "left").fillna(0.0, ["score"]))
    by_rule = F.when(blocked, "block").when(F.col("rule").isNotNull(), "allow")
    return (judged.drop("score").withColumn("_url_key", key).join(scores, "_url_key", "left").drop("_url_key")
            .withColumn("score", F.coalesce("score", F.lit(0.0)))
            .withColumn("verdict", F.coalesce(by_rule, F.when(F.col("score") < threshold, "block").otherwise("allow"))))


def with_rule(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """``pages`` with the ``host`` and ``path`` of each url and the longest ``rule`` that covers it."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract("url", parts, 1), ascii_uppercase, ascii_lowercase)
    found: Column = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, path = rule.partition("/")
        covered = any_of([F.col("host") == name, F.col("host").endswith("." + name)])
        found = F.when(covered & F.col("path").startswith("/" + path), rule).otherwise(found)
    return (pages.withColumn("host", F.coalesce(host, F.lit("")))
            .withColumn("path", F.coalesce(F.regexp_extract("url", parts, 2), F.lit(""))).withColumn("rule", found))


def log_ratios(urls: DataFrame, learned: DataFrame) -> DataFrame:
    """Per URL, how much likelier a character is among accepted than among rejected URLs (mean logarithm).

    ``urls(url, _url_key)`` holds each URL once, ``learned(_url_key, accepted, rejected)`` how often
    it is an example of either kind.  URLs without characters have no row in the result.
    """
    sequences = store(urls.join(learned, "_url_key", "left").fillna(0, ["accepted", "rejected"])
                      .mapInPandas(_sequences, "_url_key long, accepted long, rejected long, sequences array<long>"), "url-sequences")
    each = sequences.select("_url_key", "accepted", "rejected", F.explode("sequences").alias("sequence"))
    counts = store(_sums(each, F.col("sequence")), "sequence-counts")
    # Stored, so that the join can broadcast a small table or split the rows of a frequent sequence.
    ratios = store(reduce(lambda shorter, order: _chances(counts, order, shorter), range(ORDER + 1), None)
                   .select("sequence", F.log(F.col("chance_accepted") / F.col("chance_rejected")).alias("ratio")), "sequence-ratios")
    return each.select("_url_key", "sequence").join(ratios, "sequence").groupBy("_url_key").agg(F.avg("ratio").alias("score"))


def _sums(counts: DataFrame, sequence: Column) -> DataFrame:
    return counts.groupBy(sequence.alias("sequence")).agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))


def _chances(counts: DataFrame, order: int, shorter: DataFrame | None) -> DataFrame:
    """The chances of the last character of every sequence after ``order`` others, given those after one less."""
    own = _sums(counts, F.col("sequence").bitwiseAND(F.lit((1 << _BITS * (order + 1)) - 1)))
    contexts = _sums(own, F.shiftright("sequence", _BITS)).toDF("context", "all_accepted", "all_rejected")
    found = own.withColumn("context", F.shiftright("sequence", _BITS)).join(contexts, "context")
    if shorter is None:
        found = found.withColumns({"chance_accepted": F.lit(1 / 256), "chance_rejected": F.lit(1 / 256)})
    else:
        found = (found.withColumn("end", F.col("sequence").bitwiseAND(F.lit((1 << _BITS * order) - 1)))
                 .join(shorter.withColumnRenamed("sequence", "end"), "end"))
    return found.select("sequence", *[
        ((F.col(kind) + SMOOTHING * F.col(f"chance_{kind}")) / (F.col(f"all_{kind}") + SMOOTHING)).alias(f"chance_{kind}")
        for kind in ("accepted", "rejected")])


def _sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each URL, every character with the ``ORDER`` before it as one number, the last in the lowest bits."""
    for batch in batches:
        found = []
        for url in batch["url"]:
            chars = np.frombuffer(url.lower().encode("utf-8", "surrogatepass"), np.uint8).astype(np.int64) + 1
            padded = np.concatenate((np.zeros(ORDER, np.int64), chars))
            found.append(sum(padded[ORDER - back:len(padded) - back] << (_BITS * back) for back in range(ORDER + 1)))
        yield batch[["_url_key", "accepted", "rejected"]].assign(sequences=found)


def _threshold(scored: DataFrame) -> float:
    """The score that separates held-out accepted and rejected examples best, from a histogram."""
    bins = (scored.groupBy(F.round(F.greatest(F.lit(-5.0), F.least(F.lit(5.0), "score")), 2).alias("bin"))
            .agg(F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected")).toPandas().sort_values("bin"))
    if not len(bins) or not bins["accepted"].sum() or not bins["rejected"].sum():
        return float("-inf")
    caught = bins["rejected"].cumsum() / bins["rejected"].sum() - bins["accepted"].cumsum() / bins["accepted"].sum()
    best = int(caught.to_numpy().argmax())
    above = bins["bin"].iloc[best + 1:best + 2]
    return float((bins["bin"].iloc[best] + (above.iloc[0] if len(above) else 5.0)) / 2)
