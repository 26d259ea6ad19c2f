"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import Stager

# Tasks over which the links of one node are spread.
PIECES = 16


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node that has a link; a component is named by its smallest node.

    Alternates two steps until every link points from a node to the smallest
    node of its component: each node passes its smallest neighbour to its larger
    neighbours, then to its smaller ones. The number of links never grows, the
    smallest neighbour is found by a map-side combined minimum, and each round
    is written out, so a lost executor repeats one round at most. A node's links
    meet that minimum in ``PIECES`` groups, so a node that is linked with a third
    of all others keeps no task waiting. Links with a null end are ignored.
    """
    stage = Stager(links.sparkSession)
    large, small = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    edges = stage(links.where((F.col(a) != F.col(b))).select(large, small).distinct(), "round-0")
    before, number = None, 0
    while (state := _state(edges)) != before:
        before, number = state, number + 1
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        stars = _to_smallest(both, both.where("v > u"))
        edges = stage(_to_smallest(stars, stars).distinct(), f"round-{number}")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _to_smallest(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Links of ``moved`` (u to v) hung below the smallest of u and its neighbours, with u itself."""
    piece = F.pmod(F.xxhash64("v"), F.lit(PIECES)).cast("int")
    smallest = (
        neighbours.select("u", "v", F.element_at(F.array(*(F.lit(1 << n) for n in range(PIECES))), piece + 1).alias("bit"))
        .groupBy(F.col("u").alias("node"))
        .agg(F.min("v").alias("least"), F.bit_or("bit").alias("bits"))
        .withColumn("least", F.least("node", "least"))
    )
    # One row for each piece that has links: never more rows than links.
    occurring = F.filter(F.sequence(F.lit(0), F.lit(PIECES - 1)), lambda n: F.getbit("bits", n) == 1)
    least = smallest.select("node", "least", F.explode(occurring).alias("of_piece"))
    moved = moved.withColumn("piece", piece)
    hung = moved.join(least, (moved["u"] == least["node"]) & (moved["piece"] == least["of_piece"])).select(
        F.col("v").alias("u"), F.col("least").alias("v")
    )
    own = smallest.select(F.col("node").alias("u"), F.col("least").alias("v"))
    return hung.unionByName(own).where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("decimal(20)"))).first())
