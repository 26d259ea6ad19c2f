"""Where jobs keep the tables they stage and write.

Staged and result tables live under the shared folder the cluster names in
``spark.checkpoint.dir``, so they survive the loss of any executor and cut
long lineages.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Bumped whenever the layout of staged tables changes, so old stages are not reused.
STAGE_FORMAT = "benefit-audit-stage-2"


# Optional runtime setting naming a sub-folder of the work area, to keep the
# tables of separate runs (tests, timings) apart.
WORK_SUBDIR_CONF = "spark.benefit_audit.work_subdir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for staged tables.

    Taken from ``spark.checkpoint.dir``, or from the SparkContext's checkpoint
    folder when that was set in code; an optional sub-folder may be named by
    ``spark.benefit_audit.work_subdir``. A session on a local master, whose
    executors share the machine's disk, gets a new temporary folder when none
    is named; on a cluster that is an error.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder and re.match(r"local(\[|$)", context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="benefit-audit-"))
        folder = context.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = folder.rstrip("/")
    sub = spark.conf.get(WORK_SUBDIR_CONF, None)
    return f"{folder}/{sub}" if sub else folder


def snapshot_key(spark: SparkSession, *paths: str, rules: str = "") -> str:
    """A short digest naming a snapshot of input tables: every file's path, size and modification time.

    ``rules`` stands for whatever else decides the results, such as the supplier catalog.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha256(f"{STAGE_FORMAT}:{rules}".encode())
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        h.update(str(fs.makeQualified(hpath).toString()).encode())
        if fs.exists(hpath):
            found, files = fs.listFiles(hpath, True), []
            while found.hasNext():
                f = found.next()
                files.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
            h.update("\n".join(sorted(files)).encode())
        else:
            h.update(b"missing")
    return h.hexdigest()[:16]


def table_bytes(spark: SparkSession, path: str) -> int:
    """Stored size of a table."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(hpath).getLength()


def job_dir(spark: SparkSession, *parts: str) -> str:
    return "/".join([work_dir(spark), "benefit_audit", *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table write to ``path`` finished (its commit marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet; a partitioned table is first rebalanced on its
    partition columns, so each partition gets a few right-sized files and a
    partition holding a large share of the rows is split over several tasks."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


class Stager:
    """Writes intermediate tables under one folder of the shared work area and
    reads them back, cutting lineage so later stages plan against a small,
    already-computed table instead of re-planning its whole history.

    With ``reuse``, a table already completely written under the same name is
    read instead of recomputed; the folder must then be named after the
    inputs it was computed from (see ``snapshot_key``).
    """

    def __init__(self, spark: SparkSession, root: str | None = None, reuse: bool = False):
        self.spark = spark
        self.root = root or job_dir(spark, "stage", uuid.uuid4().hex)
        self.reuse = reuse

    def sub(self, name: str) -> "Stager":
        return Stager(self.spark, f"{self.root}/{name}", self.reuse)

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        if not (self.reuse and is_complete(self.spark, path)):
            df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
