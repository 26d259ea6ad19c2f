"""Resharding a corpus into shards of near equal size while moving as few bytes as possible.

The current shards and the new capacities form a flow network: bytes that stay
in their shard cost nothing, bytes that change it cost one each. The cheapest
flow says how many bytes go from each old shard to each new one. Old shards are
cut into small blocks, blocks are dealt to the flows, and only shards that give
or take a block are written again.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import Stager
from .columns import unused_name
from .running import running_total, slice_of

# Blocks in an even share of one shard; their size is the grain of the balance.
BLOCKS_PER_SHARD = 256


def cheapest_flow(held: dict[int, int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """Bytes to send from each old shard to each new one so that the fewest change shard.

    ``held`` gives each old shard's bytes; old and new shard ``i`` are one place.
    All paths cost 0 (stay) or 1 (move), so the flow is cheapest when as much as
    fits stays, and what is left can take any free capacity.
    """
    flow = {(s, s): min(size, capacities[s]) for s, size in held.items() if s < len(capacities)}
    room = [c - flow.get((s, s), 0) for s, c in enumerate(capacities)]
    target = 0
    for shard in sorted(held):
        left = held[shard] - flow.get((shard, shard), 0)
        while left:
            while not room[target]:
                target += 1
            sent = min(left, room[target])
            flow[shard, target] = sent
            room[target] -= sent
            left -= sent
    return {arc: sent for arc, sent in flow.items() if sent}


def deal_blocks(blocks: list[tuple[int, int, int]], shards: int) -> dict[tuple[int, int], int]:
    """New shard of each ``(old shard, block, bytes)``: large blocks first, each along the flow with most room."""
    held: dict[int, int] = defaultdict(int)
    for old, _, size in blocks:
        held[old] += size
    total = sum(held.values())
    room = [total * (s + 1) // shards - total * s // shards for s in range(shards)]
    flow = cheapest_flow(held, room)
    ways: dict[int, list[int]] = defaultdict(list)
    for old, new in flow:
        ways[old].append(new)
    out = {}
    for old, block, size in sorted(blocks, key=lambda b: (-b[2], b)):
        new = max(ways[old], key=lambda s: (min(room[s], flow[old, s]), -s))
        room[new] -= size
        flow[old, new] -= size
        out[old, block] = new
    return out


def text_bytes(text: Column) -> Column:
    """Size of a document: its text in UTF-8 and one byte more."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def reshard(docs: DataFrame, old_shard: Column, shards: int = 16, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``), ``slot`` and ``affected`` to every row of ``docs``.

    ``old_shard`` tells where a row lies now: a number, or anything else that sorts,
    such as the name of its file. Shard sizes come within a block of an even
    share, a block being 1/256 of it or a single larger document. ``slot`` numbers
    a shard's rows from 0 without gaps. ``affected`` is false for rows of a shard
    that keeps exactly its rows. Rows are placed by a hash of text and id, so
    equal texts lie together as far as the balance allows. Null texts count one
    byte; rows that are wholly alike may share a slot order but never a slot.
    Columns already called ``shard``, ``slot`` or ``affected`` are replaced.
    """
    stage = Stager(docs.sparkSession)
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot", "affected")]
    home, rank, places, place, piece, one = (unused_name(docs, n) for n in ("home", "rank", "places", "place", "slice", "one"))
    # High bits keep equal texts together, low bits tell their documents apart.
    placed = F.shiftleft(F.xxhash64(text), 32).bitwiseOR(F.hash(doc_id).cast("long").bitwiseAND((1 << 32) - 1))
    rows = docs.select(*kept, old_shard.alias(home), placed.alias(rank))
    spots = stage(
        rows.groupBy(F.col(home).alias("home"), F.col(rank).alias("rank")).agg(F.sum(text_bytes(F.col(text))).alias("size")),
        "spots",
    )
    numbered = Window.orderBy(F.col("home").isNull(), "home")  # one row for each old shard
    homes = stage(
        spots.groupBy("home").agg(F.sum("size").alias("bytes")).withColumn("old", F.row_number().over(numbered) - 1), "homes"
    )
    grain = max(1, (homes.agg(F.sum("bytes")).first()[0] or 0) // (shards * BLOCKS_PER_SHARD))
    line = running_total(spots.withColumn("slice", _slice("rank")), ["home"], "slice", ["rank"], "size", "at")
    blocks = stage(
        line.groupBy("home", F.expr(f"at div {grain}").alias("block"))
        .agg(F.sum("size").alias("size"), F.min("rank").alias("first"))
        .join(homes.select(F.col("home").alias("of_home"), "old"), F.col("home").eqNullSafe(F.col("of_home"))),
        "blocks",
    )
    # There are at most shards * BLOCKS_PER_SHARD blocks, and one more for each old shard.
    dealt = deal_blocks([tuple(r) for r in blocks.select("old", "block", "size").collect()], shards)
    moved = {s for (old, _), new in dealt.items() if old != new for s in (old, new)}
    plan = docs.sparkSession.createDataFrame(
        [(*block, new, new in moved) for block, new in dealt.items()],
        "plan_old int, plan_block long, shard int, affected boolean",
    )
    ranges = blocks.join(plan, (F.col("old") == F.col("plan_old")) & (F.col("block") == F.col("plan_block")))
    by_home = stage(
        ranges.groupBy(F.col("home").alias("of_home")).agg(
            F.array_sort(F.collect_list(F.struct("first", "shard", "affected"))).alias(places)
        ),
        "places",
    )
    found = F.element_at(places, _count_upto(F.col(places), F.col(rank), len(dealt)))
    # Spark may move a filter on the search to the side of the join that has no ranks. It leaves alone what
    # depends on the order of rows, as this condition, which always holds, seems to.
    found = F.when(F.monotonically_increasing_id() >= 0, found)
    sharded = rows.join(by_home, F.col(home).eqNullSafe(F.col("of_home"))).withColumn(place, found)
    sharded = sharded.select(*kept, rank, f"{place}.shard", f"{place}.affected").withColumn(piece, _slice(rank))
    # "affected" depends on the shard alone; as a key it lets a filter on it act before the texts are shuffled.
    keys = ["shard", "affected"]
    return running_total(sharded.withColumn(one, F.lit(1)), keys, piece, [rank, doc_id], one, "slot").select(
        *kept, "shard", "slot", "affected"
    )


def _count_upto(places: Column, rank: Column, most: int) -> Column:
    """How many of up to ``most`` sorted places begin at ``rank`` or before, by binary search."""
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(max(most, 1).bit_length()))))
    further = lambda at, step: F.get(places, at + step - 1)["first"] <= rank
    return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(further(at, step), step).otherwise(0))


def _slice(rank: str) -> Column:
    """The slice of a signed rank, in the order of the ranks."""
    return slice_of(F.col(rank).bitwiseXOR(F.lit(-(1 << 63))))


def rewrite_shards(resharded: DataFrame, folder: str) -> DataFrame:
    """Write the shards that changed to ``folder``, a Parquet folder for each; the whole new layout.

    ``folder`` must not exist. Rows of shards that keep exactly their rows are
    read from where they lie.
    """
    resharded.where("affected").write.partitionBy("shard").parquet(folder)
    written = resharded.sparkSession.read.schema(resharded.schema).parquet(folder)
    return written.select(*resharded.columns).unionByName(resharded.where("not affected"))
