"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its shingles'
64-bit hashes have it. Documents link when their fingerprints differ in few
bits, and linked documents form a group.

Two fingerprints that differ in at most ``distance`` bits agree wholly on some
``blocks - distance`` of ``blocks`` bit blocks. Each choice of such blocks, with
the bits found there, names a shard; a shard's fingerprints go into a BK-tree,
whose children are keyed by their Hamming distance to the parent, and a lookup
follows only edges within the radius. Links therefore never need more than one
shard, no tree holds the whole corpus, and none is sent through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import Stager
from .columns import unused_name
from .components import connected_components
from .groups import spread_groups, whole_groups

HASH_SEED = 42
# Most fingerprints in one part of a shard; a tree holds one part.
PART_ROWS = 4096
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)  # of each byte value, lowest first
_SHIFTS = np.arange(8) * 256


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a text's word shingles, A-Z lower-cased; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
    # Count each byte value at each of the eight places, then spread the counts over bits.
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _SHIFTS).ravel(), minlength=2048).reshape(8, 256)
    ones = (seen @ _BITS).ravel()
    return sum(1 << int(i) for i in np.flatnonzero(2 * ones > len(hashes)))


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (a signed 64-bit integer) for every row."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py(), shingle) for t in texts], dtype=np.uint64)
        return pa.array(found.view(np.int64))

    return docs.select(F.col(doc_id).alias("doc_id"), hashed(F.col(text).cast("binary")).alias("fingerprint"))


class BKTree:
    """Integers by Hamming distance: a node is ``[value, children]``, children keyed by distance."""

    def __init__(self) -> None:
        self.root: list | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = [value, {}]
            return
        node = self.root
        while d := (value ^ node[0]).bit_count():
            child = node[1].get(d)
            if child is None:
                node[1][d] = [value, {}]
                return
            node = child

    def within(self, value: int, radius: int) -> Iterator[int]:
        todo = [self.root] if self.root else []
        while todo:
            known, children = todo.pop()
            d = (value ^ known).bit_count()
            if d <= radius:
                yield known
            for edge in range(d - radius, d + radius + 1):
                if edge in children:
                    todo.append(children[edge])


def shard_links(values: list[int], parts: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of one tile as far as they are within ``radius`` of each other.

    Only links between groups that are still apart are returned, so there are
    fewer links than fingerprints however many pairs are near.
    """
    parent = {v: v for v in values}

    def top(v: int) -> int:
        while parent[v] != v:
            parent[v] = v = parent[parent[v]]
        return v

    tree, links = BKTree(), []
    first = min(parts)
    one_part = first == max(parts)
    for part, value in sorted(zip(parts, values)):
        if one_part or part != first:
            for near in tree.within(value, radius):
                if (a := top(near)) != (b := top(value)):
                    parent[max(a, b)] = min(a, b)
                    links.append((value, near))
        if one_part or part == first:
            tree.add(value)
    return links


def fingerprint_links(distinct: DataFrame, distance: int = 3, blocks: int = 5, part_rows: int = PART_ROWS) -> DataFrame:
    """``a, b``: links that connect all fingerprints of ``distinct`` within ``distance`` bits of each other."""
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    spans = [((1 << cuts[i + 1]) - (1 << cuts[i])) for i in range(blocks)]
    masks = [sum(chosen) for chosen in combinations(spans, blocks - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    rows = distinct.select("fingerprint", F.explode(shards).alias("shard"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, ends in whole_groups(batches, ("shard", "tile")):
            values = table.column("fingerprint").to_numpy().tolist()
            parts = table.column("part").to_numpy().tolist()
            links = []
            for i in np.flatnonzero(np.diff(ends) > 1).tolist():
                links += shard_links(values[ends[i] : ends[i + 1]], parts[ends[i] : ends[i + 1]], distance)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return spread_groups(rows, "shard", "fingerprint", part_rows).mapInArrow(link, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is written as 16 hexadecimal digits. ``component_id`` is the
    smallest ``doc_id`` reachable by links of at most ``distance`` differing bits.
    Texts with equal fingerprints are one node, so copies add no links. Null,
    empty and blank texts share the fingerprint zero. Repeated ids each get a
    row; a null id gets a row too but never names a group, so ``component_id`` is
    null only where no row of the group has an id.
    """
    stage = Stager(docs.sparkSession)
    known = stage(fingerprints(docs, doc_id, text, shingle), "fingerprints")
    distinct = stage(known.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct")
    parts = connected_components(fingerprint_links(distinct, distance))
    grouped = distinct.join(parts, distinct["fingerprint"] == parts["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component")
    )
    names = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = stage(grouped.join(names, "component").select("fingerprint", "component_id"), "named")
    return known.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest id.

    Rows are told apart by id and text, so different texts that share an id are
    separate documents. A row without an id stays only where no row of its group
    has one; of rows equal in id and text one is kept.
    """
    stage = Stager(docs.sparkSession)
    row = unused_name(docs, "row")
    # Structs compare field by field, so rows with an id come before those without.
    key = F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"))
    keyed = docs.withColumn(row, key)
    found = stage(near_duplicates(keyed, row, text, **options), "groups")
    # Most documents stay, so the join carries the keys of those that go.
    gone = stage(found.where("doc_id != component_id").select("doc_id").distinct(), "gone")
    kept = keyed.join(gone, keyed[row] == gone["doc_id"], "left_anti")
    repeated = found.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = stage(repeated, "repeated")
    if repeated.isEmpty():
        return kept.drop(row)
    once = kept.join(repeated, kept[row] == repeated["doc_id"], "left_anti")
    again = kept.join(repeated, kept[row] == repeated["doc_id"], "left_semi").dropDuplicates([row])
    return once.unionByName(again).drop(row)
