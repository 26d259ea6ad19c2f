"""Matching billed against expected deductions and classifying differences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..catalog import (
    STATUS_INVOICE_ONLY,
    STATUS_LEDGER_ONLY,
    STATUS_OK,
    STATUS_VALUE_MISMATCH,
)
from ..schemas import MONEY


def difference(billed: Column, expected: Column) -> Column:
    """Billed minus expected, rounded half to even to 4 places."""
    return F.bround(billed - expected, 4).cast(MONEY)


def classify(diff: Column, expected: Column, billed: Column, tolerance: Column) -> Column:
    """The four ordered status rules. Status follows values, not presence."""
    return (
        F.when(F.abs(diff) <= tolerance, F.lit(STATUS_OK))
        .when(expected == 0, F.lit(STATUS_INVOICE_ONLY))
        .when(billed == 0, F.lit(STATUS_LEDGER_ONLY))
        .otherwise(F.lit(STATUS_VALUE_MISMATCH))
    )


def match(ledger: DataFrame, totals: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer match of ledger rows with invoice totals on ``keys + employee_id``.

    ``ledger`` has ``keys, employee_id, employee_name, expected_*``; ``totals``
    has ``keys, employee_id, billed_deduction, billed_cost, covered_lives``.
    Repeated ledger rows each keep their own match. Only the two deductions
    are filled with 0 on the missing side.
    """
    joined = ledger.join(totals, [*keys, "employee_id"], "full_outer")
    billed = F.coalesce(F.col("billed_deduction"), F.lit(0).cast(MONEY))
    expected = F.coalesce(F.col("expected_deduction"), F.lit(0).cast(MONEY))
    return (
        joined.withColumn("billed_deduction", billed)
        .withColumn("expected_deduction", expected)
        .withColumn("difference", difference(F.col("billed_deduction"), F.col("expected_deduction")))
    )


def with_status(matched: DataFrame, tolerance: Column) -> DataFrame:
    """Add ``status`` to what ``match`` returned; ``tolerance`` may be one of its columns or a literal."""
    status = classify(F.col("difference"), F.col("expected_deduction"), F.col("billed_deduction"), tolerance)
    return matched.withColumn("status", status)
