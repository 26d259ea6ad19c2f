"""Uploaded files in a plain folder, told apart by their names.

An upload service stores each file under ``upload_name``: the moment it arrived, a
dash, and its whole path with every character encoded that a file name can't hold. All
that the audit needs is in that name, so files may lie in any subfolders, and none is hidden
from Spark, whatever it was called. (Spark skips names, also of subfolders, that begin with ``_`` or ``.``.) A file stored under another name counts with
the path it lies at and the time it was changed.

The path ends in ``<employer>/<YYYY-MM>/<upload>/<file name>``, which gives the cycle. Files whose
path doesn't belong to no cycle and are left out.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_STORED = r"/([0-9]{1,15})-([^/]+)$"
_CYCLE = r"([^/]+)/([0-9]{4})-([0-9]{2})/[^/]+/([^/]+)$"
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def upload_name(arrived_at: dt.datetime, path: str) -> str:
    """The name to store an upload under; ``arrived_at`` must know its time zone."""
    return f"{(arrived_at - _EPOCH) // dt.timedelta(milliseconds=1)}-{quote(path, safe='')}"


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """``stored, run_id, path, file_name, arrived_at`` of every file in a cycle; no file is opened."""
    stored = F.col("path")
    named = stored.rlike(_STORED)
    files = _files(spark, folder).select(
        stored.alias("stored"),
        F.when(named, F.url_decode(F.regexp_extract(stored, _STORED, 2))).otherwise(stored).alias("path"),
        F.when(named, F.timestamp_millis(F.regexp_extract(stored, _STORED, 1).try_cast("long")))
        .otherwise(F.col("modificationTime"))
        .alias("arrived_at"),
    )
    part = lambda n: F.regexp_extract("path", _CYCLE, n)
    return files.where(F.col("path").rlike(_CYCLE)).select(
        "stored", F.concat(part(1), F.lit("_"), part(3), part(2)).alias("run_id"), "path", part(4).alias("file_name"), "arrived_at"
    )


def read_contents(spark: SparkSession, folder: str) -> DataFrame:
    """``stored, content`` of every file; Spark packs small files into tasks by their size."""
    return _files(spark, folder).select(F.col("path").alias("stored"), "content")
