"""Payroll ledger rows: expected amounts per employee and supplier block.

The ledger is wide (one block of invoice, deduction and cost columns per
supplier). One pass over its data rows unpivots the resolved blocks into one
row per employee row and supplier. Repeated employee rows stay separate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..catalog import LEDGER_SHEET
from ..functions.periods import employer_of
from ..functions.cells import (
    cell_at,
    is_numeric_nonzero,
    numeric_or_zero,
    squash_name,
    to_key,
    trim_trailing_empty,
)


def ledger_key_rows(blocks: DataFrame, grids: DataFrame) -> DataFrame:
    """Data rows of each ledger whose ``mat`` cell is numeric and non-zero.

    One row per sheet row (not per supplier): ``file_id, run_id, row_no,
    employee_id, cells, name_cell``.
    """
    layout = blocks.select("file_id", "run_id", "key_col", "name_col", "first_data_row").dropDuplicates(["file_id"])
    rows = (
        grids.where(F.col("sheet") == LEDGER_SHEET)
        .select("file_id", "row_no", "cells")
        .join(layout, "file_id")
        .where(F.col("row_no") >= F.col("first_data_row"))
    )
    key = cell_at(F.col("cells"), F.col("key_col"))
    return rows.where(is_numeric_nonzero(key)).select(
        "file_id",
        "run_id",
        "row_no",
        to_key(key).alias("employee_id"),
        "cells",
        cell_at(F.col("cells"), F.col("name_col")).alias("name_cell"),
    )


def resolved_blocks(blocks: DataFrame) -> DataFrame:
    """Per ledger file, the suppliers whose four block positions resolved."""
    ok = (
        F.col("block_col").isNotNull()
        & F.col("invoice_col").isNotNull()
        & F.col("deduction_col").isNotNull()
        & F.col("cost_col").isNotNull()
    )
    return (
        blocks.where(ok)
        .groupBy("file_id")
        .agg(F.collect_list(F.struct("supplier_id", "invoice_col", "deduction_col", "cost_col")).alias("blocks"))
    )


def ledger_rows(key_rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """Expected amounts per ledger row and resolved supplier block."""
    per_file = resolved_blocks(blocks)
    cells = F.col("cells")
    return (
        key_rows.join(per_file, "file_id")
        .select("file_id", "run_id", "row_no", "employee_id", "cells", "name_cell", F.explode("blocks").alias("b"))
        .select(
            "file_id",
            "run_id",
            F.col("b.supplier_id").alias("supplier_id"),
            "row_no",
            "employee_id",
            F.when(F.col("name_cell.kind") == "text", F.col("name_cell.text")).alias("employee_name"),
            numeric_or_zero(cell_at(cells, F.col("b.invoice_col"))).alias("expected_invoice"),
            numeric_or_zero(cell_at(cells, F.col("b.deduction_col"))).alias("expected_deduction"),
            numeric_or_zero(cell_at(cells, F.col("b.cost_col"))).alias("expected_cost"),
        )
    )


def duplicate_ledger_rows(key_rows: DataFrame) -> DataFrame:
    """Employees listed more than once in one ledger, and whether their rows are identical.

    Repeated keys are counted first, so only their rows are compared cell by cell.
    """
    keys = ["file_id", "employee_id"]
    repeated = key_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").select(*keys)
    return (
        key_rows.join(repeated, keys, "left_semi")
        .groupBy("file_id", "run_id", "employee_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(trim_trailing_empty(F.col("cells"))).alias("_lo"),
            F.max(trim_trailing_empty(F.col("cells"))).alias("_hi"),
        )
        .where(F.col("copies") >= 2)
        .select("file_id", "run_id", "employee_id", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    )


def name_conflicts(key_rows: DataFrame) -> DataFrame:
    """Employee keys carrying different names across an employer's ledgers."""
    name = F.when(F.col("name_cell.kind") == "text", squash_name(F.col("name_cell.text")))
    named = key_rows.select(
        employer_of(F.col("run_id")).alias("employer"), "employee_id", "run_id", name.alias("name")
    )
    return (
        named.groupBy("employer", "employee_id")
        .agg(
            F.array_sort(F.collect_set(F.when(F.col("name") != "", F.col("name")))).alias("names"),
            F.count_distinct("run_id").alias("cycles"),
        )
        .where(F.size("names") >= 2)
    )
