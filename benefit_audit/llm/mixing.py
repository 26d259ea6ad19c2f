"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end, and the line is cut
into blocks of equally many words. A schedule of slots says which source comes
next: slot i takes the point ``i * golden ratio mod 1`` and falls to the source
whose share of the unit interval holds it, so every stretch of the schedule is
close to the target shares. The k-th slot of a source takes its k-th block;
past the end of the line a source starts over.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import Stager
from .columns import unused_name
from .running import SLICES, running_total, slice_of

GOLDEN = (math.sqrt(5) - 1) / 2
# Cells of the unit interval through which points find their source.
CELLS = 4096


def shuffled(doc_id: Column) -> Column:
    """The hash that orders a source's documents."""
    return F.xxhash64(F.lit("mix"), doc_id)


def source_targets(
    sizes: DataFrame, share: float, most: float, least: float = 0.0, weights: tuple[float, ...] = (5, 2, 1)
) -> DataFrame:
    """``source, source_no, source_size, target`` from ``source, source_size``, one row per source.

    Sources in code-point order, null last, get the repeating ``weights``. Their
    targets add up to ``share`` times all sizes, at least ``least`` and at most
    ``most`` times the source's own size; what a full source can't take goes to
    the others by weight.
    """
    every = Window.orderBy(F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    by_room = Window.orderBy("fill", "source_no")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") - 1) % len(weights) + 1)
    rows = (
        sizes.withColumn("source_no", F.row_number().over(every))
        .withColumn("weight", weight)
        .withColumn("room", (most - least) * F.col("source_size"))
        .withColumn("fill", F.col("room") / F.col("weight"))
        .withColumn("wanted", (share - least) * F.sum("source_size").over(everything))
    )
    # The level at which sources not yet full share what the fuller ones leave.
    filled = F.coalesce(F.sum("room").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.col("wanted") - filled) / sharing)
    first_open = F.min(F.when(F.col("fill") > F.col("level"), F.struct("fill", "source_no", "level"))).over(everything)
    extra = F.least("room", F.coalesce(first_open["level"], F.lit(math.inf)) * F.col("weight"))
    return rows.select("source", "source_no", "source_size", (least * F.col("source_size") + extra).alias("target"))


def source_lines(
    docs: DataFrame, stage: Stager, doc_id: str, text: str, source: str, **targets
) -> tuple[DataFrame, DataFrame]:
    """Documents with their place on their source's line, and the sources with their targets; both written."""
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = stage(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(doc_id).alias("doc_id"),
            F.col(source).alias("source"),
            words.alias("size"),
            shuffled(F.col(doc_id)).alias("order"),
        ),
        "sizes",
    )
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stage(source_targets(sums, **targets).withColumn("words", F.round("target").cast("long")), "targets")
    numbered = sized.join(
        sources.withColumnRenamed("source", "of_source"), F.col("source").eqNullSafe(F.col("of_source"))
    ).drop("of_source")
    # Slices follow the unsigned order of the hash, so rows are ordered by it too.
    unsigned = F.col("order").bitwiseXOR(F.lit(-(1 << 63)))
    numbered = numbered.withColumn("slice", slice_of(F.col("order"))).withColumn("order", unsigned)
    return stage(running_total(numbered, ["source_no"], "slice", ["order", "row"], "size", "at"), "lines"), sources


def schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """``slot, source_no, block``: every block that the targets ask for, in the order in which the mix takes it.

    A source gets as many slots as points fall into its share. The few blocks
    that rounding leaves over follow at the end of the schedule, so each source
    meets its target exactly.
    """
    everything = Window.partitionBy()
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("target").over(everything)
    shares = sources.where("words > 0").select(
        "source_no",
        F.ceil(F.col("words") / block_words).alias("blocks"),
        (F.coalesce(F.sum("target").over(upto), F.lit(0.0)) / total).alias("low"),
    )
    shares = shares.withColumn("high", F.coalesce(F.lead("low").over(Window.orderBy("source_no")), F.lit(1.0)))
    slots = int((sources.agg(F.sum("words")).first()[0] or 0) // block_words)
    points = (
        sources.sparkSession.range(slots)
        .withColumn("point", F.pmod((F.col("id") + 1) * F.lit(GOLDEN), F.lit(1.0)))
        .withColumn("cell", F.floor(F.col("point") * CELLS))
    )
    cells = shares.withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS)))
    )
    drawn = points.join(cells, "cell").where("low <= point and point < high")
    drawn = drawn.select("source_no", "blocks", F.col("id").alias("slot"), F.lit(1).alias("one"))
    drawn = drawn.withColumn("stretch", (F.col("slot") / F.lit(max(1, -(-slots // SLICES)))).cast("int"))
    ranked = running_total(drawn, ["source_no"], "stretch", ["slot"], "one", "block")
    got = drawn.groupBy(F.col("source_no").alias("no")).agg(F.count("*").alias("got"))
    short = shares.join(got, F.col("source_no") == F.col("no"), "left").withColumn("got", F.coalesce("got", F.lit(0)))
    closing = short.where("got < blocks").select(
        F.lit(slots).cast("long").alias("slot"), "source_no", F.explode(F.expr("sequence(got, blocks - 1)")).alias("block")
    )
    return ranked.where("block < blocks").select("slot", "source_no", "block").unionByName(closing)


def mix(
    docs: DataFrame,
    share: float = 1.5,
    most: float = 2.0,
    weights: tuple[float, ...] = (5, 2, 1),
    block_words: int = 2048,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """The mix, and the documents it draws on.

    The mix has a row for each stretch of a document in a slot: ``slot, source_no,
    block, row, first_word, end_word`` (counted along the text, end exclusive),
    to be read by ``slot``, then ``block, row``. The documents come as ``row, doc_id,
    source, size, source_size, target``, a row for each row of ``docs``; sizes are
    words. Null texts have no words and are never taken; a null source is a
    source of its own; repeated ids and rows are separate documents.
    """
    stage = Stager(docs.sparkSession)
    lines, sources = source_lines(
        docs, stage, doc_id, text, source, share=share, most=most, weights=weights
    )
    rounds = lines.where("size > 0").withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1))))
    begun = rounds.withColumn("begin", F.col("at") + F.col("round") * F.col("source_size")).where("begin < words")
    begun = begun.withColumn("end", F.least(F.col("begin") + F.col("size"), "words"))
    pieces = begun.withColumn("block", F.explode(F.expr(f"sequence(begin div {block_words}, (end - 1) div {block_words})")))
    first = F.greatest(F.col("begin"), F.col("block") * block_words) - F.col("begin")
    end = F.least(F.col("end"), (F.col("block") + 1) * block_words) - F.col("begin")
    pieces = pieces.select("source_no", "block", "row", first.alias("first_word"), end.alias("end_word"))
    mixed = pieces.join(schedule(sources, block_words), ["source_no", "block"])
    return mixed, lines.select("row", "doc_id", "source", "size", "source_size", "target")


def repeat_to_targets(
    docs: DataFrame,
    share: float = 1.5,
    most: float = 2.0,
    least: float = 1.0,
    weights: tuple[float, ...] = (5, 2, 1),
    block_words: int = 2048,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Whole documents in the order of the schedule, each as often as its slots begin it.

    Targets are those of ``source_targets``; with ``least`` 1 every document stays
    and the rest of the share repeats documents by weight. A source exceeds its
    target by part of a document at most (documents that share an id go
    together). The rows are sorted by slot over all partitions, so every written file
    has about the same mix of sources; documents of sources without any words
    have no slot and come first. Columns are those of ``docs``.
    """
    stage = Stager(docs.sparkSession)
    lines, sources = source_lines(
        docs, stage, doc_id, text, source, share=share, most=most, least=least, weights=weights
    )
    slot, order, of = (unused_name(docs, n) for n in ("slot", "order", "of"))
    # Documents without words may lie at the very end of a line; they go with its last word.
    at = F.greatest(F.least(F.max("at"), F.max("source_size") - 1), F.lit(0))
    places = lines.groupBy("source_no", F.col("source").alias(of), F.col("order").alias(order)).agg(
        at.alias("at"), F.max("source_size").alias("source_size"), F.max("words").alias("words")
    )
    turns = places.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1))))
    begin = F.col("at") + F.col("turn") * F.col("source_size")
    turns = turns.where((begin < F.col("words")) | (F.col("turn") < math.floor(least)))
    turns = turns.withColumn("block", F.floor(begin / block_words))
    slots = schedule(sources, block_words).withColumnRenamed("slot", slot)
    turns = stage(turns.join(slots, ["source_no", "block"], "left").select(of, order, slot), "turns")
    hashed = shuffled(docs[doc_id]).bitwiseXOR(F.lit(-(1 << 63)))
    taken = docs.join(turns, docs[source].eqNullSafe(turns[of]) & (hashed == turns[order]))
    return taken.repartitionByRange(slot, order).sortWithinPartitions(slot, order).select(*docs.columns)
