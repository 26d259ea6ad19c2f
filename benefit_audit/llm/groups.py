"""Comparing rows within groups of any size, in tasks of bounded size.

``spread_groups`` deals the rows of each group into parts; a group with more
than one part becomes one tile for each pair of its parts. Every two rows of a
group meet in a tile, and no tile holds more than two parts. ``whole_groups``
then hands over whole tiles inside tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_groups(rows: DataFrame, key: str, spread_by: str, part_rows: int) -> DataFrame:
    """Add ``part`` and ``tile``, and sort each partition by ``key, tile``.

    Groups of up to ``part_rows`` rows keep one part and one tile, 0. Larger ones
    get about ``part_rows`` rows in a part, dealt by a hash of ``spread_by``, and
    each row is repeated for every tile of its part. Groups of one row are left
    out, for they hold nothing to compare.
    """
    sizes = rows.groupBy(F.col(key).alias("group_key")).agg(F.count("*").alias("group_rows")).where("group_rows > 1")
    parts = F.ceil(F.col("group_rows") / part_rows).cast("int")
    dealt = rows.join(sizes, F.col(key) == F.col("group_key")).withColumn("parts", parts)
    dealt = dealt.withColumn("part", F.expr(f"cast(pmod(xxhash64({spread_by}), parts) as int)"))
    # The tile of parts p <= q is p * parts + q.
    tile = F.explode(
        F.transform(
            F.sequence(F.lit(0), F.col("parts") - 1),
            lambda other: F.least("part", other).cast("long") * F.col("parts") + F.greatest("part", other),
        )
    )
    tiled = dealt.withColumn("tile", tile).drop("group_key", "group_rows", "parts")
    return tiled.repartition(key, "tile").sortWithinPartitions(key, "tile")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches that never cut a group of equal ``keys``, with the offsets at which groups begin and end."""
    held: list[pa.RecordBatch] = []

    def bounded(table: pa.RecordBatch) -> np.ndarray:
        change = np.zeros(max(table.num_rows - 1, 0), bool)
        for k in keys:
            column = table.column(k).to_numpy(zero_copy_only=False)
            change |= column[1:] != column[:-1]
        return np.concatenate(([0], np.flatnonzero(change) + 1, [table.num_rows]))

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        ends = bounded(batch)
        same = len(ends) == 2 and all(held[0].column(k)[0] == batch.column(k)[0] for k in keys)
        if same:  # the group goes on
            continue
        table = pa.concat_batches(held)
        ends = bounded(table)
        yield table.slice(0, ends[-2]), ends[:-1]
        held = [table.slice(ends[-2])]
    if held:
        table = pa.concat_batches(held)
        yield table, bounded(table)
