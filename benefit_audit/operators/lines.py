"""Invoice data rows: which are covered lives, which are dropped and why.

Every data row of a winning invoice is read once here; the kept lines, the
dropped-row audit, the quarantine of unreadable amounts and the per-employee
totals are all projections of ``invoice_rows``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..catalog import BUILT_IN_SUPPLIERS
from ..functions.cells import (
    cell_at,
    convertible_money,
    is_number,
    is_numeric,
    is_numeric_nonzero,
    is_truthy,
    numeric_money,
    numeric_or_zero,
    to_key,
    trim_trailing_empty,
)
from ..schemas import MONEY


def _by_rule(slot: Column, suppliers, truthy_value, numeric_value) -> Column:
    expr = F.when(F.lit(False), truthy_value)
    for s in suppliers:
        expr = expr.when(slot == s.supplier_id, truthy_value if s.line_rule == "truthy" else numeric_value)
    return expr


def invoice_rows(layouts: DataFrame, grids: DataFrame, suppliers=BUILT_IN_SUPPLIERS) -> DataFrame:
    """Every data row (row_no >= first_data_row) of each laid-out invoice's sheet.

    Columns: file identity, ``row_no``, ``cells`` and the role cells, plus
    ``truthy_rule``, ``reason`` (why a row is not a line, null when kept),
    ``deduction``/``cost`` as money and ``bad_deduction``/``bad_cost`` for
    kept Bradesco-style rows whose amounts cannot be read. Rows of a file that
    lacks required columns are excluded.

    Per-row work is a handful of compiled expressions on three cells picked
    by position; the supplier's line rule arrives as a column of the small
    layout table rather than as a per-row branch on the supplier.
    """
    usable = layouts.where(F.size("missing") == 0).select(
        "file_id",
        F.col("run_id").alias("file_run_id"),
        F.col("slot").alias("supplier_id"),
        F.col("expected_sheet").alias("sheet"),
        "first_data_row",
        "key_col",
        "deduction_col",
        "cost_col",
        _by_rule(F.col("slot"), suppliers, F.lit(True), F.lit(False)).alias("truthy_rule"),
    )
    cells = F.col("cells")
    picked = (
        grids.select("file_id", "sheet", "row_no", "cells")
        .join(usable, ["file_id", "sheet"])
        .where(F.col("row_no") >= F.col("first_data_row"))
        .select(
            "file_id",
            F.col("file_run_id").alias("run_id"),
            "supplier_id",
            "row_no",
            "cells",
            "truthy_rule",
            cell_at(cells, F.col("key_col")).alias("key_cell"),
            cell_at(cells, F.col("deduction_col")).alias("deduction_cell"),
            cell_at(cells, F.col("cost_col")).alias("cost_cell"),
        )
    )
    key, ded, cost = F.col("key_cell"), F.col("deduction_cell"), F.col("cost_cell")
    truthy_rule = F.col("truthy_rule")
    ded_ok = F.when(truthy_rule, is_truthy(ded)).otherwise(is_numeric(ded))
    reason = (
        F.when(~is_numeric(key), F.lit("key_not_numeric"))
        .when(key["num"] == 0, F.lit("key_zero"))
        .when(~is_numeric_nonzero(key), F.lit("key_out_of_range"))
        .when(~ded_ok, F.when(truthy_rule, F.lit("deduction_empty_or_zero")).otherwise(F.lit("deduction_not_numeric")))
    )
    deduction = F.when(truthy_rule, convertible_money(ded)).otherwise(numeric_money(ded))
    cost_amount = F.when(
        truthy_rule, F.when(is_truthy(cost), convertible_money(cost)).otherwise(F.lit(0).cast(MONEY))
    ).otherwise(numeric_or_zero(cost))
    classified = picked.select("*", reason.alias("reason"), deduction.alias("_deduction"), cost_amount.alias("_cost"))
    kept = F.col("reason").isNull()
    return classified.select(
        "file_id",
        "run_id",
        "supplier_id",
        "row_no",
        "cells",
        "key_cell",
        "deduction_cell",
        "cost_cell",
        "truthy_rule",
        "reason",
        F.when(kept, to_key(key)).alias("employee_id"),
        F.when(kept, F.col("_deduction")).alias("deduction"),
        F.when(kept, F.col("_cost")).alias("cost"),
        (kept & truthy_rule & F.col("_deduction").isNull()).alias("bad_deduction"),
        (kept & truthy_rule & is_truthy(cost) & F.col("_cost").isNull()).alias("bad_cost"),
    )


def employee_totals(rows: DataFrame) -> DataFrame:
    """Kept lines summed per file and employee, with an unreadable-amount flag.

    One pass over the rows serves both the totals and the per-file checks:
    ``file_line_flags`` and ``clean_totals`` read this much smaller table.
    """
    kept = rows.where(F.col("reason").isNull())
    return kept.groupBy("file_id", "run_id", "supplier_id", "employee_id").agg(
        F.sum("deduction").cast(MONEY).alias("billed_deduction"),
        F.sum("cost").cast(MONEY).alias("billed_cost"),
        F.count(F.lit(1)).alias("covered_lives"),
        F.max(F.col("bad_deduction") | F.col("bad_cost")).alias("bad_number"),
    )


def file_line_flags(totals: DataFrame) -> DataFrame:
    """Per file: kept lines and whether any kept line has an unreadable amount."""
    return totals.groupBy("file_id").agg(
        F.sum("covered_lives").alias("kept_lines"),
        F.max("bad_number").alias("bad_number"),
    )


def clean_totals(totals: DataFrame, flags: DataFrame) -> DataFrame:
    """Per-employee totals of files whose amounts all converted."""
    clean = flags.where(~F.col("bad_number")).select("file_id")
    return totals.join(clean, "file_id", "left_semi").select(
        "file_id", "run_id", "supplier_id", "employee_id", "billed_deduction", "billed_cost", "covered_lives"
    )


def invoice_lines(rows: DataFrame, flags: DataFrame) -> DataFrame:
    """Kept covered-life lines of files without unreadable amounts."""
    clean = flags.where(~F.col("bad_number")).select("file_id")
    return (
        rows.where(F.col("reason").isNull())
        .join(clean, "file_id", "left_semi")
        .select("file_id", "run_id", "supplier_id", "row_no", "employee_id", "deduction", "cost")
    )


def dropped_lines(rows: DataFrame) -> DataFrame:
    """Data rows that are not covered lives, with the first reason that applies."""
    return rows.where(F.col("reason").isNotNull()).select("file_id", "run_id", "supplier_id", "row_no", "reason")


def bad_number_quarantine(rows: DataFrame) -> DataFrame:
    """Cells of kept Bradesco-style rows that cannot be read as money."""
    roles = F.array(
        F.when(F.col("bad_deduction"), F.struct(F.lit("deduction").alias("role"), F.col("deduction_cell").alias("cell"))),
        F.when(F.col("bad_cost"), F.struct(F.lit("cost").alias("role"), F.col("cost_cell").alias("cell"))),
    )
    return (
        rows.where(F.col("bad_deduction") | F.col("bad_cost"))
        .select("file_id", "run_id", "supplier_id", "row_no", F.explode(F.filter(roles, lambda r: r.isNotNull())).alias("q"))
        .select(
            "file_id",
            "run_id",
            "supplier_id",
            "row_no",
            F.col("q.role").alias("role"),
            F.col("q.cell.kind").alias("kind"),
            F.col("q.cell.text").alias("raw"),
        )
    )


def repeated_lines(rows: DataFrame, flags: DataFrame) -> DataFrame:
    """Groups of identical kept lines within one invoice (each copy is billed).

    Lines are compared by the SHA-256 of their cells, so no task has to hold the cells themselves.
    """
    # -0 and 0 are the same amount.
    content = F.replace(F.to_json(trim_trailing_empty(F.col("cells"))), F.lit('"num":-0.0}'), F.lit('"num":0.0}'))
    lines = (
        rows.where(F.col("reason").isNull())
        .select("file_id", "run_id", "supplier_id", "row_no", "employee_id", "deduction", F.unhex(F.sha2(content, 256)).alias("_line"))
        .join(flags.where(~F.col("bad_number")).select("file_id"), "file_id", "left_semi")
    )
    return (
        lines.groupBy("file_id", "run_id", "supplier_id", "_line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("row_no").alias("first_row_no"),
            F.first("employee_id").alias("employee_id"),
            F.first("deduction").alias("_deduction"),
        )
        .where(F.col("copies") >= 2)
        .select(
            "file_id",
            "run_id",
            "supplier_id",
            "employee_id",
            "copies",
            "first_row_no",
            ((F.col("copies") - 1) * F.col("_deduction")).cast(MONEY).alias("extra_deduction"),
        )
    )


def zero_deduction_lives(rows: DataFrame) -> DataFrame:
    """Lines with a numeric non-zero key and a deduction that is the number 0."""
    zero = is_numeric_nonzero(F.col("key_cell")) & is_number(F.col("deduction_cell")) & (
        F.col("deduction_cell.num") == 0
    )
    cost = F.when(is_number(F.col("cost_cell")), F.col("cost_cell.num").try_cast(MONEY)).otherwise(
        F.lit(0).cast(MONEY)
    )
    return (
        rows.where(zero)
        .groupBy("run_id", "supplier_id")
        .agg(
            F.count(F.lit(1)).alias("zero_lives"),
            F.sum(cost).cast(MONEY).alias("cost_on_zero"),
            F.first(~F.col("truthy_rule")).alias("kept"),
        )
    )


def footer_check(layouts: DataFrame, grids: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Compare each invoice's footer total with the sum of its line deductions."""
    usable = layouts.where(F.col("key_col").isNotNull() & F.col("deduction_col").isNotNull()).select(
        "file_id",
        "run_id",
        "slot",
        F.col("expected_sheet").alias("sheet"),
        "first_data_row",
        "key_col",
        "deduction_col",
    )
    rows = (
        grids.select("file_id", "sheet", "row_no", "cells")
        .join(usable.drop("run_id", "slot"), ["file_id", "sheet"])
        .where(F.col("row_no") >= F.col("first_data_row"))
    )
    key = cell_at(F.col("cells"), F.col("key_col"))
    ded = cell_at(F.col("cells"), F.col("deduction_col"))
    ded_num = F.when(is_number(ded), ded.num.try_cast(MONEY))
    per_row = rows.select("file_id", "row_no", (~is_numeric(key) & is_number(ded)).alias("footer_like"), ded_num.alias("amount"))
    footer = per_row.groupBy("file_id").agg(
        F.max(F.when(F.col("footer_like"), F.struct("row_no", "amount"))).alias("f")
    )
    with_footer = per_row.join(footer.select("file_id", F.col("f.row_no").alias("footer_row")), "file_id", "left")
    lines_total = (
        with_footer.where(F.col("footer_row").isNull() | (F.col("row_no") < F.col("footer_row")))
        .groupBy("file_id")
        .agg(F.sum("amount").alias("lines_total"))
    )
    out = (
        usable.select("file_id", "run_id", "slot")
        .join(footer, "file_id", "left")
        .join(lines_total, "file_id", "left")
        .select(
            "file_id",
            "run_id",
            "slot",
            F.col("f.row_no").alias("footer_row"),
            F.col("f.amount").cast(MONEY).alias("footer_total"),
            F.coalesce(F.col("lines_total"), F.lit(0)).cast(MONEY).alias("lines_total"),
        )
    )
    diff = (F.col("footer_total") - F.col("lines_total")).cast(MONEY)
    return out.withColumn("difference", diff).withColumn(
        "matches", F.abs(F.col("difference")) <= F.lit(tolerance).cast(MONEY)
    )
