"""Reading the intake tables from a folder of Parquet files.

``intake_files`` carries raw workbook bytes in ``content``. Every reader here
selects only the columns it needs, so metadata-only stages never read the
bytes off storage (column pruning reaches the Parquet scan).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INTAKE_META = ["file_id", "run_id", "path", "file_name", "arrived_at"]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_intake(spark: SparkSession, folder: str) -> DataFrame:
    """File metadata only, without the bytes."""
    return read_table(spark, folder, "intake_files").select(*INTAKE_META)


def read_intake_content(spark: SparkSession, folder: str) -> DataFrame:
    """Files that carry workbook bytes: ``file_id, run_id, content``."""
    return (
        read_table(spark, folder, "intake_files")
        .where(F.col("content").isNotNull())
        .select("file_id", "run_id", "content")
    )


def read_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sheet_rows").select(
        "file_id", "run_id", "sheet", "row_no", "cells"
    )


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "audit_requests")
