"""Building intake rows and typed sheet rows for small test cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from benefit_audit.catalog import BUILT_IN_SUPPLIERS
from benefit_audit.operators import routing
from benefit_audit.plans.audit import CycleAudit
from benefit_audit.schemas import SHEET_ROWS
from benefit_audit.sources.grids import Grids
from benefit_audit.sources.storage import Stager
from benefit_audit.sources.workbooks import DECODED_SCHEMA, decode_contents

INTAKE = "file_id bigint, run_id string, path string, file_name string, arrived_at timestamp, content binary"


def cell(v):
    """Python value to a (kind, text, num) cell: str is text, numbers are numbers, None is empty."""
    if isinstance(v, tuple):
        return v
    if v is None:
        return ("empty", None, None)
    if isinstance(v, bool):
        return ("bool", "TRUE" if v else "FALSE", 1.0 if v else 0.0)
    if isinstance(v, str):
        return ("text", v, None)
    return ("number", None, float(v))


def grid(file_id: int, run_id: str, sheet: str, rows: dict[int, list]) -> list[tuple]:
    return [(file_id, run_id, sheet, rn, [cell(v) for v in values]) for rn, values in rows.items()]


def upload(file_id: int, run_id: str, name: str, minute: int = 0, content: bytes | None = None) -> tuple:
    arrived = dt.datetime(2026, 4, 2, 9, minute)
    return (file_id, run_id, f"/intake/{run_id}/{file_id}/{name}", name, arrived, content)


def audit(spark, files: list[tuple], rows: list[tuple], suppliers=BUILT_IN_SUPPLIERS):
    """Run the monthly audit over in-memory uploads and sheet rows; returns (results, errors) rows."""
    intake = spark.createDataFrame(files, INTAKE)
    sheet_rows = spark.createDataFrame(rows, SHEET_ROWS)
    with_bytes = intake.where(F.col("content").isNotNull())
    decoded = decode_contents(with_bytes) if with_bytes.count() else spark.createDataFrame([], DECODED_SCHEMA)
    grids = Grids.from_parts(sheet_rows, decoded)
    routed = routing.route_files(intake.drop("content"), suppliers)
    cycle = CycleAudit(routed, grids, Stager(spark), suppliers)
    return cycle.results.collect(), cycle.errors.collect(), cycle
