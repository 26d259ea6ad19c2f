"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import Stager

SLICES = 1024


def slice_of(hashed: Column) -> Column:
    """The slice, 0 to ``SLICES - 1``, of a 64-bit hash; slices follow the hash's unsigned order."""
    return F.shiftrightunsigned(hashed, 54).cast("int")


def running_total(rows: DataFrame, keys: list[str], piece: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same ``keys``.

    Rows are ordered by the integer column ``piece``, then by ``order``. No task
    ever sees a whole group: totals per (keys, piece) give each piece its start,
    and only a piece is ordered in one place, so ``piece`` should cut large
    groups finely. Null keys form a group of their own. Rows that tie in
    ``order`` must be alike in everything that matters to the caller.

    The starts are written first: their size is then known before the rows are
    joined with them, and the rows are shuffled once, for the ordering.
    """
    totals = rows.groupBy(*keys, piece).agg(F.sum(value).alias("piece_total"))
    before = Window.partitionBy(*keys).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        *(F.col(k).alias(f"start_{k}") for k in [*keys, piece]),
        F.coalesce(F.sum("piece_total").over(before), F.lit(0)).alias("piece_start"),
    )
    starts = Stager(rows.sparkSession)(starts, "starts")
    same = None
    for k in [*keys, piece]:
        test = F.col(k).eqNullSafe(F.col(f"start_{k}"))
        same = test if same is None else same & test
    earlier = Window.partitionBy(*keys, piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(starts, same)
        .withColumn(name, F.col("piece_start") + F.coalesce(F.sum(value).over(earlier), F.lit(0)))
        .drop("piece_start", *(f"start_{k}" for k in [*keys, piece]))
    )
