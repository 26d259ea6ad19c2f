"""A file's grid: decoded workbook rows together with stored sheet rows.

Workbook bytes are decoded once per input snapshot and staged as a Parquet
table (the ``sheet_rows`` schema plus a per-file status row), so every later
job reads typed rows instead of decoding again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import folders, storage, tables
from .workbooks import DECODED_SCHEMA, decode_contents, decode_status, decoded_rows


DECODE_BATCH_FILES = 64
# Stored workbook bytes that one decoding task takes on.
DECODE_TASK_BYTES = 32 << 20


def decoding_session(spark: SparkSession) -> SparkSession:
    """A session that hands whole files to Python a few at a time, whatever other queries do."""
    own = spark.newSession()
    own.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(DECODE_BATCH_FILES))
    return own


def write_decoded(contents: DataFrame, target: str, batch: int | None = None, bucket: Column | None = None) -> None:
    """Decode ``file_id, run_id, content`` rows into ``target``, with a list of the files whose rows are withdrawn.

    A target that grows by batches keeps each in a folder of its own, and its rows in folders by ``bucket``.
    """
    part = "" if batch is None else f"/batch={batch}"
    decoded = decode_contents(contents)
    if bucket is None:
        storage.write_table(decoded, f"{target}/found{part}")
    else:
        storage.write_table(decoded.withColumn("bucket", bucket), f"{target}/found{part}", ["bucket"])
    found = contents.sparkSession.read.schema(DECODED_SCHEMA).parquet(f"{target}/found{part}")
    storage.write_table(found.where("sheet is null and row_no > 0").select("file_id"), f"{target}/withdrawn{part}")


def read_decoded(spark: SparkSession, target: str, parts: Column | None = None) -> DataFrame:
    """What ``write_decoded`` wrote, without the rows of workbooks that proved damaged further on.

    ``parts`` is a condition on ``batch`` and ``bucket``; other folders are not read.
    """
    found = spark.read.schema(DECODED_SCHEMA if parts is None else f"{DECODED_SCHEMA}, batch int, bucket int")
    found = found.parquet(f"{target}/found")
    if parts is not None:
        found = found.where(parts).drop("batch", "bucket")
    withdrawn = spark.read.schema("file_id bigint").parquet(f"{target}/withdrawn").select("file_id")
    return found.join(withdrawn, (found["file_id"] == withdrawn["file_id"]) & found["sheet"].isNotNull(), "left_anti")


def stage_decoded(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Decode every stored workbook of ``folder`` into a staged table and read it back.

    The table lands in ``target`` or, by default, under the shared work folder,
    named after a digest of the intake table; an already complete table for the
    same snapshot is reused.
    """
    if target is None:
        key = storage.snapshot_key(spark, tables.table_path(folder, "intake_files"))
        target = storage.job_dir(spark, "decoded", key)
    if not storage.is_complete(spark, f"{target}/withdrawn"):
        # Spread whole files over tasks: a workbook cannot be split, so the
        # number of files, not their splits, sets the parallelism of decoding.
        stored = storage.table_bytes(spark, tables.table_path(folder, "intake_files"))
        tasks = max(spark.sparkContext.defaultParallelism, stored // DECODE_TASK_BYTES)
        write_decoded(tables.read_intake_content(decoding_session(spark), folder).repartition(tasks, "file_id"), target)
    return read_decoded(spark, target)


def stage_uploads(spark: SparkSession, folder: str, uploads: DataFrame, target: str) -> DataFrame:
    """Decode the files of a plain folder, which ``uploads`` numbers, like ``stage_decoded``."""
    if not storage.is_complete(spark, f"{target}/withdrawn"):
        contents = folders.read_contents(decoding_session(spark), folder)
        write_decoded(contents.join(uploads.select("stored", "file_id", "run_id"), "stored"), target)
    return read_decoded(spark, target)


@dataclass
class Grids:
    """Typed rows of every file that has them, and which files are readable."""

    rows: DataFrame  # file_id, run_id, sheet, row_no, cells
    readable: DataFrame  # file_id
    unreadable: DataFrame  # file_id, run_id, problem

    @classmethod
    def from_parts(cls, sheet_rows: DataFrame, decoded: DataFrame) -> "Grids":
        status = decode_status(decoded)
        rows = sheet_rows.select("file_id", "run_id", "sheet", "row_no", "cells").unionByName(
            decoded_rows(decoded)
        )
        readable = (
            # A workbook without any row has no grid, though its bytes can be read.
            sheet_rows.select("file_id").unionByName(decoded_rows(decoded).select("file_id")).distinct()
        )
        unreadable = status.where(~F.col("readable")).select("file_id", "run_id", "problem")
        return cls(rows=rows, readable=readable, unreadable=unreadable)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Grids":
        return cls.from_parts(tables.read_sheet_rows(spark, folder), stage_decoded(spark, folder))
