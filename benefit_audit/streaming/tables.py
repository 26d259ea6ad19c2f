"""Tables kept current by streaming micro-batches, at a cost that follows what a micro-batch brings.

``History`` keeps every delivered row, in folders by cycle, and tells the new
rows of a micro-batch from repeated deliveries. It takes the place of streaming
state, which would have to hold every key for ever, as a file may arrive at any
time; only the folders of a micro-batch's cycles are read.

``CycleLog`` keeps what was computed for each cycle, append-only:
each micro-batch writes the rows of the cycles it recomputed under
``batch=<id>`` and records those cycles in a manifest; readers keep, for each
cycle, only the rows of the newest batch that recomputed it, even when that
batch produced no rows for it.

A micro-batch that runs again writes its own folders anew, so a restart neither
loses nor repeats rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import storage


def _versions(spark: SparkSession, root: str, prefix: str, complete: bool = True) -> list[int]:
    """Versions under ``root`` (directory names ``<prefix><n>``), by default only those with a commit marker."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name.startswith(prefix) and (not complete or fs.exists(marker)):
            out.append(int(name[len(prefix):]))
    return sorted(out)


# Folders over which stored history is spread by cycle.
BUCKETS = 64


def cycle_bucket() -> Column:
    return F.pmod(F.xxhash64("run_id"), F.lit(BUCKETS)).cast("int")


class Delivered(NamedTuple):
    cycles: DataFrame  # run_id of the cycles that a micro-batch has rows of
    known: DataFrame  # keys of those cycles' rows from earlier micro-batches
    rows: DataFrame  # all rows of those cycles so far, each key once
    buckets: list[int]


class History:
    def __init__(self, spark: SparkSession, root: str, schema: str, keys: list[str]):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.keys = keys

    def add(self, batch: DataFrame, batch_id: int) -> Delivered:
        """Store a micro-batch and look up what came before for its cycles."""
        columns = [c.split(" ")[0] for c in self.schema.split(", ")]
        rows = batch.select(*columns, cycle_bucket().alias("bucket")).dropDuplicates(self.keys)
        storage.write_table(rows, f"{self.root}/batch={batch_id}", ["bucket"])
        stored = self.spark.read.schema(f"{self.schema}, batch int, bucket int").parquet(self.root)
        new = stored.where(F.col("batch") == batch_id)
        cycles = new.select("run_id").distinct()
        buckets = [r.bucket for r in new.select("bucket").distinct().collect()]  # at most BUCKETS
        near = stored.where((F.col("batch") <= batch_id) & F.col("bucket").isin(buckets)).join(cycles, "run_id", "left_semi")
        known = near.where(F.col("batch") < batch_id).select(*self.keys).distinct()
        return Delivered(cycles, known, near.select(*columns).dropDuplicates(self.keys), buckets)


class CycleLog:
    def __init__(self, spark: SparkSession, root: str, schema: str, key: str = "run_id"):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.key = key

    def write(self, rows: DataFrame, cycles: DataFrame, batch_id: int) -> None:
        """Record that ``cycles`` were recomputed in ``batch_id`` with exactly ``rows``."""
        tag = F.lit(batch_id).alias("batch")
        storage.write_table(rows.select("*", tag), f"{self.root}/rows/batch={batch_id}")
        storage.write_table(
            cycles.select(self.key).distinct().select("*", tag), f"{self.root}/manifest/batch={batch_id}"
        )

    def current(self) -> DataFrame:
        batches = _versions(self.spark, f"{self.root}/manifest", "batch=")
        if not batches:
            return self.spark.createDataFrame([], self.schema)
        manifest = self.spark.read.schema(f"{self.key} string, batch int").parquet(
            *[f"{self.root}/manifest/batch={b}" for b in batches]
        )
        latest = manifest.groupBy(self.key).agg(F.max("batch").alias("batch"))
        rows = self.spark.read.schema(f"{self.schema}, batch int").parquet(
            *[f"{self.root}/rows/batch={b}" for b in batches]
        )
        return rows.join(latest, [self.key, "batch"], "left_semi").drop("batch")
