"""Near-duplicate embeddings: all links above a cosine, found by a subspace pigeonhole join.

Unit vectors with cosine ``c`` lie at squared distance ``2 - 2c``. Vectors are
rotated, so that distance spreads evenly over coordinates, and cut into blocks
of few coordinates. Whatever the pair, at least one block holds no more than its
proportional share of the squared distance. Each block is joined by range: slabs
of its first coordinate, as wide as the block's radius, bring together all pairs
within that radius. Pairs near enough in a block are then verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import Stager
from .components import connected_components
from .groups import spread_groups, whole_groups

# Vectors in one part of a slab; a task compares two parts at most.
PART_ROWS = 1024
# Room for rounding in comparisons that only choose candidates.
SLACK = 1e-9


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length as double-precision unit vectors."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def rotated(x: np.ndarray) -> np.ndarray:
    """Rows of ``x`` under a fixed random rotation; a row's result does not depend on the other rows."""
    d = x.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(d).standard_normal((d, d)))[0]
    out = np.zeros_like(x)
    for i in range(d):
        out += x[:, i : i + 1] * rotation[i]
    return out


def block_edges(d: int, blocks: int) -> np.ndarray:
    return np.linspace(0, d, min(blocks, d) + 1).astype(int)


def near_pairs(x: np.ndarray, allowed: np.ndarray, block: int, edges: np.ndarray, cosine: float) -> np.ndarray:
    """Which rows of ``x`` link, among ``allowed`` pairs whose first block within its share is ``block``."""
    r = rotated(x)
    shares = (2 - 2 * cosine) * np.diff(edges) / edges[-1]
    own = r[:, edges[block] : edges[block + 1]]
    lengths = (own * own).sum(axis=1)
    linked = np.zeros((len(x), len(x)), bool)
    for top in range(0, len(x), 256):
        rows = slice(top, top + 256)
        apart = lengths[rows, None] + lengths - 2 * own[rows] @ own.T
        a, b = np.nonzero((apart <= shares[block] + SLACK) & allowed[rows])
        a += top
        a, b = a[a < b], b[a < b]
        for some in range(0, len(a), 65536):
            i, j = a[some : some + 65536], b[some : some + 65536]
            gaps = np.add.reduceat((r[i] - r[j]) ** 2, edges[:-1], axis=1) <= shares + SLACK
            # argmax is the first block within its share, so each pair counts in one block only.
            good = gaps.any(axis=1) & (gaps.argmax(axis=1) == block) & ((x[i] * x[j]).sum(axis=1) >= cosine)
            linked[i[good], j[good]] = linked[j[good], i[good]] = True
    return linked


def first_linked(linked: np.ndarray) -> np.ndarray:
    """For each row, the first row that links reach from it."""
    first = np.full(len(linked), -1)
    for start in range(len(linked)):
        if first[start] >= 0:
            continue
        first[start] = start
        new = linked[start] & (first < 0)
        while new.any():
            first[new] = start
            new = linked[new].any(axis=0) & (first < 0)
    return first


def vector_links(
    distinct: DataFrame, cosine: float = 0.93, blocks: int = 4, part_rows: int = PART_ROWS
) -> DataFrame:
    """``vec_id, linked, root`` from ``vec_id, label, copies, embedding``.

    ``linked`` counts the vectors (with their copies) linked to ``vec_id`` in one
    comparison, ``root`` is a vector that its links reach; rows add up over all
    comparisons. There are no more rows than compared vectors, however many link.
    """

    def slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("embedding").value_lengths().to_numpy()
            for d in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == d))
                r = rotated(unit_vectors(rows.column("embedding")))
                edges = block_edges(d, blocks)
                for b, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
                    width = np.sqrt((2 - 2 * cosine) * (high - low) / d + SLACK) + SLACK
                    slab = np.floor(r[:, low] / width).astype(np.int64)
                    for visit in (0, 1):
                        yield pa.RecordBatch.from_arrays(
                            [*rows.columns, *(pa.array(np.full(len(r), v)) for v in (b, visit)), pa.array(slab + visit)],
                            [*rows.schema.names, "block", "visit", "slab"],
                        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, ends in whole_groups(batches, ("slab_key", "tile")):
            for start, end in zip(ends[:-1], ends[1:]):
                if end - start > 1:
                    yield from _compare_tile(table.slice(start, end - start), blocks, cosine)

    kinds = dict(distinct.dtypes)
    columns = ", ".join(f"{c} {kinds[c]}" for c in ("vec_id", "label", "copies", "embedding"))
    placed = distinct.select("vec_id", "label", "copies", "embedding").mapInArrow(
        slabs, f"{columns}, block long, visit long, slab long"
    )
    keyed = placed.withColumn("slab_key", F.xxhash64("label", F.size("embedding"), "block", "slab"))
    return spread_groups(keyed, "slab_key", "vec_id", part_rows).mapInArrow(
        compare, f"vec_id {kinds['vec_id']}, linked long, root {kinds['vec_id']}"
    )


def _compare_tile(tile: pa.RecordBatch, blocks: int, cosine: float) -> Iterator[pa.RecordBatch]:
    part, visit, copies = (tile.column(c).to_numpy() for c in ("part", "visit", "copies"))
    # Two visitors meet where one of them is at home; rows of one part meet in that part's own tile.
    allowed = (visit[:, None] == 0) | (visit == 0)
    if part.min() != part.max():
        allowed &= part[:, None] != part
    x = unit_vectors(tile.column("embedding"))
    linked = near_pairs(x, allowed, tile.column("block")[0].as_py(), block_edges(x.shape[1], blocks), cosine)
    any_link = linked.any(axis=1)
    if any_link.any():
        rows = pa.array(np.flatnonzero(any_link))
        roots = pa.array(first_linked(linked)[any_link])
        ids = tile.column("vec_id")
        sums = pa.array((linked[any_link] @ copies).astype(np.int64))
        yield pa.RecordBatch.from_arrays([ids.take(rows), sums, ids.take(roots)], ["vec_id", "linked", "root"])


def near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = 0.93,
    vec_id: str = "vec_id",
    label: str = "label",
    embedding: str = "embedding",
    **options,
) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vectors``.

    Vectors link when their labels are equal and their cosine is at least
    ``cosine``. ``n_links`` counts the other rows linked directly; ``component_id``
    is the smallest id that links reach, the row's own included. Rows with a null
    label or id, and vectors that are null, empty, zero or hold a null or
    non-finite number, link with nothing. Vectors of different length never
    link. Equal vectors are compared once and counted as often as they occur.
    """
    stage = Stager(vectors.sparkSession)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(embedding).alias("embedding"))
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(
        F.exists("embedding", lambda v: v != 0)
        & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))),
        F.lit(False),
    )
    known = rows.where(sound)
    distinct = stage(
        known.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct"
    )
    links = stage(vector_links(distinct, cosine, **options), "links")
    counts = links.groupBy(F.col("vec_id").alias("node_id")).agg(F.sum("linked").alias("linked"))
    parts = connected_components(links, "vec_id", "root")
    grouped = distinct.join(counts, F.col("vec_id") == F.col("node_id"), "left").drop("node_id")
    grouped = stage(
        grouped.join(parts, F.col("vec_id") == F.col("node"), "left").select(
            F.col("label").alias("of_label"),
            F.col("embedding").alias("of_embedding"),
            (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        ),
        "grouped",
    )
    same = (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of_embedding"))
    return known.join(grouped, same).select("vec_id", "n_links", "component_id").unionByName(
        rows.where(~sound).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    )
