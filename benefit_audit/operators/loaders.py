"""Per-employee invoice totals per supplier, and the plug-in point for new layouts.

Every loader returns the same four required columns (``employee_id,
billed_deduction, billed_cost, covered_lives``), one row per employee and
cycle, so the matching stage never depends on a supplier's layout.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import INVOICE_TOTALS, require_columns


def loader_totals(totals_by_file: DataFrame, invoice_status: DataFrame, winners: DataFrame, slot: str) -> DataFrame:
    """Totals of each cycle's winning file for ``slot``, for files that pass every invoice check."""
    files = (
        winners.where(F.col("slot") == slot)
        .select("run_id", "file_id")
        .join(invoice_status.where(F.col("code").isNull()).select("file_id"), "file_id", "left_semi")
    )
    out = totals_by_file.drop("run_id").join(files, "file_id").select(
        "run_id", "employee_id", "billed_deduction", "billed_cost", "covered_lives"
    )
    validated = validate_totals(out, ["run_id"])
    assert_one_row_per_employee(validated, ["run_id"])
    return validated


def validate_totals(df: DataFrame, keys: list[str]) -> DataFrame:
    """Check the four required columns and their types; keep ``keys`` in front."""
    body = require_columns(df, INVOICE_TOTALS, "invoice loader output")
    if keys:
        return df.select(*keys, *body.columns)
    return body


def assert_one_row_per_employee(df: DataFrame, keys: list[str]) -> None:
    """Fail when a loader returns more than one row for an employee (runs a job)."""
    dup = df.groupBy(*keys, "employee_id").count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise ValueError("invoice loader output has more than one row for an employee")


def load_custom_invoices(
    rows: DataFrame, transform: Callable[[DataFrame], DataFrame], keys: list[str] | None = None
) -> DataFrame:
    """Plug in a supplier with its own layout.

    ``transform`` turns the supplier's sheet rows into per-employee totals; its
    output is checked against the required columns before anything uses it.
    """
    keys = keys if keys is not None else ["run_id"]
    out = rows.transform(transform)
    validated = validate_totals(out, keys)
    assert_one_row_per_employee(validated, keys)
    return validated
