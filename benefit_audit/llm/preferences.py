"""Preference examples: a shared prompt with a chosen and a rejected completion.

Both conversations of a pair start with the same turns. The longest such prefix
is rendered once, as the prompt; what follows on each side becomes a completion
with the character ranges that training should learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start: int, end: int>>"


def opening(turn: Column) -> Column:
    """What precedes a turn's text."""
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


CLOSING = "<|end|>\n"


def render(turns: Column) -> Column:
    """Turns as one text."""
    return F.array_join(
        F.transform(turns, lambda t: F.concat(opening(t), F.coalesce(t["text"], F.lit("")), F.lit(CLOSING))), ""
    )


def learned(turns: Column, role: str) -> Column:
    """Character ranges of the rendered turns that hold what ``role`` says, its closing mark included."""
    walked = F.aggregate(
        turns,
        F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")),
        lambda done, t: F.struct(
            (done["at"] + F.length(opening(t)) + F.length(F.coalesce(t["text"], F.lit(""))) + len(CLOSING)).alias("at"),
            F.when(
                t["role"] == role,
                F.array_append(
                    done["spans"],
                    F.struct(
                        (done["at"] + F.length(opening(t))).alias("start"),
                        (done["at"] + F.length(opening(t)) + F.length(F.coalesce(t["text"], F.lit(""))) + len(CLOSING)).alias("end"),
                    ),
                ),
            )
            .otherwise(done["spans"])
            .alias("spans"),
        ),
    )
    return walked["spans"]


def preference_pairs(turns: DataFrame, pair: str = "pair_id", role: str = "assistant") -> DataFrame:
    """One row for each pair from rows of ``pair, side, turn, role, text``.

    ``side`` is ``chosen`` or ``rejected``; rows with another side or a null pair are
    not part of any. Turns are read by number, those that share one by role and
    text, null first; exact repeats of a turn count once. Returns ``pair``,
    ``prompt_turns``, ``prompt``, ``chosen``, ``rejected`` and, for both completions,
    ``chosen_spans`` and ``rejected_spans``: where ``role`` speaks, as character
    ranges with exclusive ends. A side without turns has an empty completion, and
    so have both sides of a pair that never parts.
    """
    turn = F.struct("turn", "role", "text")
    sides = (
        turns.where(F.col(pair).isNotNull() & F.col("side").isin("chosen", "rejected"))
        .groupBy(F.col(pair).alias("pair"))
        .agg(*[F.array_sort(F.collect_set(F.when(F.col("side") == s, turn))).alias(s) for s in ("chosen", "rejected")])
    )
    same = F.zip_with("chosen", "rejected", lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]) & a.isNotNull() & b.isNotNull())
    parted = sides.withColumn("same", same).withColumn(
        "shared", F.when(F.array_contains("same", False), F.array_position("same", False) - 1).otherwise(F.size("same")).cast("int")
    )
    rest = {s: F.slice(s, F.col("shared") + 1, F.greatest(F.size(s), F.lit(1))) for s in ("chosen", "rejected")}
    return parted.select(
        F.col("pair").alias(pair),
        F.col("shared").alias("prompt_turns"),
        render(F.slice("chosen", 1, F.col("shared"))).alias("prompt"),
        *(render(rest[s]).alias(s) for s in rest),
        *(learned(rest[s], role).alias(f"{s}_spans") for s in rest),
    )
