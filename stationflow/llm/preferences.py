"""Formatting pairs of a chosen and a rejected conversation for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_START, _END = "<|im_start|>", "<|im_end|>\n"


def preference_pairs(turns: DataFrame) -> DataFrame:
    """``(pair_id, prompt, chosen, rejected, n_common)`` from ``turns(pair_id, chosen, turn, role, text)``.

    The longest run of equal leading turns of both conversations becomes ``prompt``, rendered once.
    The rest of each conversation is a list of ``(text, trained)`` pieces: joined they are the
    completion, and only pieces that the assistant wrote are trained on.  Turns are in the order of
    ``turn``, then role and text; exact repeats of a turn count once.  A NULL role or text is
    empty.  Turn markers inside a text are broken up.  A pair with one conversation missing, or
    with two equal ones, has an empty completion there.  Rows without a pair_id or a ``chosen``
    flag belong to no conversation and are left out.
    """
    def blank(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(""))

    turn = F.struct("turn", blank("role").alias("role"), F.replace(blank("text"), F.lit("<|"), F.lit("< |")).alias("text"))
    both = (turns.where("pair_id IS NOT NULL AND chosen IS NOT NULL").groupBy("pair_id")
            .agg(F.array_sort(F.collect_set(F.when(F.col("chosen"), turn))).alias("a"),
                 F.array_sort(F.collect_set(F.when(~F.col("chosen"), turn))).alias("b")))
    same = F.zip_with("a", "b", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    differs = F.array_position(same, False)
    both = both.withColumn("n_common", F.when(differs > 0, differs - 1).otherwise(F.size("a")).cast("int"))
    prompt = F.array_join(F.transform(F.slice("a", F.lit(1), F.col("n_common")),
                                      lambda t: F.concat(F.lit(_START), t["role"], F.lit("\n"), t["text"], F.lit(_END))), "")
    return both.select("pair_id", prompt.alias("prompt"), _completion("a").alias("chosen"), _completion("b").alias("rejected"), "n_common")


def _completion(column: str) -> Column:
    """The turns after the common ones as pieces, each header apart from what is said."""
    rest = F.filter(column, lambda _, i: i >= F.col("n_common"))
    return F.flatten(F.transform(rest, lambda t: F.array(
        F.struct(F.concat(F.lit(_START), t["role"], F.lit("\n")).alias("text"), F.lit(False).alias("trained")),
        F.struct(F.concat(t["text"], F.lit(_END)).alias("text"), (t["role"] == "assistant").alias("trained")))))
