"""Mixing sources by temperature.

A source's weight is its share of all words to the power of an exponent: 0 makes all sources equal,
1 keeps the shares, more favours large sources.  The exponent is bisected until the mix has the wanted
entropy or no source repeats more often than wanted.  Each source's documents are then dealt out in
permutations, one per repetition, by the words that stand before them, so that every block of the
result holds its budget of each source.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.tables import store
from stationflow.llm.text import count_words, free_names

#: Slots that each source's permutation is cut in; a last, partial repetition is a whole number of them.
SLOTS = 1024
#: Exponents tried in one pass over the sources, and passes.
_TRIED, _PASSES = 16, 6
#: Beyond this exponent only the largest sources are left.
_HIGHEST = 64.0


def mixed(docs: DataFrame, max_repeats: float | None = 4.0, entropy: float | None = None, words: int | None = None,
          block_words: int = 100_000_000, seed: int = 0) -> DataFrame:
    """The rows of ``docs(doc_id, text, source, ...)``, each as often as the mix wants it.

    The weights are as even as they can be with no source read more than ``max_repeats`` times or,
    if ``entropy`` is given, with that entropy (in nats) at most.  ``words`` is the budget; without one it
    is chosen so that the largest source is read exactly once.  A target that no exponent meets, such as a
    budget of more than ``max_repeats`` times all words, is a ValueError.  New columns, replacing any of
    these names: ``repeat`` (from 0), ``block`` (of about ``block_words`` words) and ``position``
    (0 to 1); sort by it for the training order.  A NULL source is a source of its own.  Documents
    without words have no weight and are kept once.
    """
    slot = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(SLOTS))
    slots = store(docs.groupBy("source", slot.alias("slot")).agg(F.sum(count_words("text")).alias("words"))
                  .where("words > 0"), "mixing")
    sources = plan(slots.groupBy("source").agg(F.sum("words").alias("words")), max_repeats, entropy, words)
    by_slot = Window.partitionBy("_source").orderBy("at")
    part = (F.col("repeats") - F.floor("repeats")) * F.col("source_words")
    every_slot = sources.select(F.col("source").alias("_source"), F.col("words").alias("source_words"), "repeats",
                                F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))).alias("at"))
    until = (every_slot.join(slots, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slot") == F.col("at")), "left")
             .withColumn("until", F.sum(F.coalesce("words", F.lit(0))).over(by_slot)))
    ends = F.transform(F.array_sort(F.collect_list(F.struct("at", (F.col("until") / F.col("source_words")).cast("float").alias("end")))), lambda x: x["end"])
    cuts = until.groupBy("_source", "repeats").agg(F.max(F.when(F.col("until") <= part + 0.5, F.col("at"))).alias("last_slot"), ends.alias("ends"))
    blocks = F.lit(max(1, round((sources.agg(F.sum(F.col("words") * F.col("repeats"))).first()[0] or 0) / block_words)))
    source, how, times = free_names(docs, "source", "plan", "times")
    # As a stored table its size is known, so that a small one is broadcast and documents stay where they are.
    plans = store(cuts.select(F.col("_source").alias(source), F.struct("repeats", "last_slot", "ends").alias(how)), "mixing-plan")
    repeats = F.col(f"{how}.repeats")
    full = F.floor(repeats).cast("int")
    reads = F.when((count_words("text") == 0) | F.col(how).isNull(), 1).otherwise(
        full + F.coalesce(slot <= F.col(f"{how}.last_slot"), F.lit(False)).cast("int"))
    # A document's place in its source: the words before its slot, and a random place in it.  Each full
    # repetition starts elsewhere in the source, which keeps the words in any stretch as they are.
    spot = F.pmod(F.xxhash64("doc_id", "text", "repeat"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    before = F.coalesce(F.get(F.col(f"{how}.ends"), slot.cast("int") - 1), F.lit(0.0))
    place = before + spot * (F.get(F.col(f"{how}.ends"), slot.cast("int")) - before)
    place = F.when(F.col("repeat") < full, F.pmod(place + F.col("repeat") * F.lit((5**0.5 - 1) / 2), F.lit(1.0))).otherwise(place)
    position = F.when(F.col(how).isNull(), spot).otherwise(F.least(F.lit(1.0), (F.col("repeat") + place) / F.greatest(repeats, F.lit(1e-9))))
    return (docs.join(plans, docs["source"].eqNullSafe(plans[source]), "left")
            .withColumn(times, reads).where(F.col(times) > 0)
            .withColumn("repeat", F.explode(F.sequence(F.lit(0), F.col(times) - 1)))
            .withColumn("position", position)
            .withColumn("block", F.least(blocks - 1, F.floor(F.col("position") * blocks)).cast("long"))
            .drop(source, how, times))


def plan(sources: DataFrame, max_repeats: float | None, entropy: float | None, words: int | None) -> DataFrame:
    """``sources(source, words)`` with ``weight`` and ``repeats``, how often each source is read."""
    total, least, most = sources.agg(F.sum("words"), F.min("words"), F.max("words")).first()
    if not total:
        return sources.withColumns({"weight": F.lit(0.0), "repeats": F.lit(0.0)})
    share = F.col("words") / F.lit(float(total))

    def fits(exponents: list[float]) -> tuple[list[bool], list[float]]:
        """Which exponents satisfy the target, and the sums that their weights are divided by."""
        found = sources.agg(*[f(share, e) for e in exponents for f in (_sum, _weighted_logarithm)]).first()
        sums, logs = found[::2], found[1::2]
        if entropy is not None:
            return [log(s) - e * w / s <= entropy for e, s, w in zip(exponents, sums, logs)], sums
        budgets = [words or _budget(total, most, e, s) for e, s in zip(exponents, sums)]
        return [max_repeats is None or b / total * (least / total) ** (e - 1) / s <= max_repeats * (1 + 1e-9)
                for b, e, s in zip(budgets, exponents, sums)], sums

    # More than 1 only lowers the entropy: the fewest repeats of any budget come with equal ones.
    low, high = 0.0, 1.0 if entropy is None else _HIGHEST
    if not fits([high])[0][0]:
        raise ValueError(f"no mix of these sources has an entropy of {entropy}" if entropy is not None else
                         f"{words} words can't be read without more than {max_repeats} repeats of {total} words")
    for _ in range(_PASSES):
        tried = [low + (high - low) * i / _TRIED for i in range(_TRIED + 1)]
        good, sums = fits(tried)
        first = good.index(True) if True in good else _TRIED
        low, high, norm = tried[max(first - 1, 0)], tried[first], sums[first]
        if first == 0:
            break
    weight = F.pow(share, F.lit(high)) / F.lit(norm)
    budget = words or _budget(total, most, high, norm)
    return sources.withColumn("weight", weight).withColumn("repeats", F.round(weight * F.lit(float(budget)) / F.col("words"), 9))


def _budget(total: int, most: int, exponent: float, norm: float) -> float:
    """The words of a mix that reads its largest, and so least repeated, source once."""
    return most / ((most / total) ** exponent / norm)


def _sum(share: Column, exponent: float) -> Column:
    return F.sum(F.pow(share, F.lit(exponent)))


def _weighted_logarithm(share: Column, exponent: float) -> Column:
    return F.sum(F.pow(share, F.lit(exponent)) * F.log(share))
