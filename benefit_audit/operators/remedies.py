"""Faults that an analyst can put right: misspelt names and headings, and lives without an employee number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..catalog import LEDGER_SLOT, STATUS_OK
from ..functions.cells import beyond_money, cell_at, cell_norm, convertible_money, is_numeric, is_numeric_nonzero, strip_space, to_key
from ..functions.folding import fold
from ..functions.periods import employer_of

CERTIFICATE_HEADER = "certif."


def files_without_results(winners: DataFrame, results: DataFrame) -> DataFrame:
    """``file_id`` of the winning invoices whose cycle and supplier have no results, and of their cycles' ledgers."""
    settled = results.select("run_id", F.col("supplier_id").alias("slot")).distinct()
    invoices = winners.where(F.col("slot") != LEDGER_SLOT).join(settled, ["run_id", "slot"], "left_anti")
    ledgers = winners.where(F.col("slot") == LEDGER_SLOT).join(invoices.select("run_id"), "run_id", "left_semi")
    return invoices.select("file_id").unionByName(ledgers.select("file_id"))


def folded_sheets(rows: DataFrame, sheets: list[str]) -> DataFrame:
    """``file_id, sheet, name`` of the sheets whose folded name is one of ``sheets``.

    Of several such sheets in a file the exactly named one counts, else the first by name.
    """
    named = rows.select("file_id", "sheet").distinct().withColumn("name", fold(F.col("sheet"))).where(F.col("name").isin(sheets))
    best = F.min(F.struct(F.col("sheet") != F.col("name"), "sheet")).alias("_best")
    return named.groupBy("file_id", "name").agg(best).select("file_id", F.col("_best.sheet").alias("sheet"), "name")


def folded_grid(rows: DataFrame, named: DataFrame) -> DataFrame:
    """Rows of the sheets that ``named`` lists, under the name it gives them and with folded texts.

    A text of white space alone stays as it is, for an amount of this kind is not an empty one.
    """
    folded = lambda text: F.coalesce(F.nullif(fold(text), F.lit("")), text)
    cells = F.transform(
        "cells", lambda c: F.when(c["kind"] == "text", c.withField("text", folded(c["text"]))).otherwise(c)
    )
    return rows.join(named, ["file_id", "sheet"]).select(
        "file_id", "run_id", F.col("name").alias("sheet"), "row_no", cells.alias("cells")
    )


def fixable_failures(folded_results: DataFrame, results: DataFrame, errors: DataFrame) -> DataFrame:
    """Suppliers and cycles that have results once names and headings are folded, but have none as they stand.

    ``code`` is the failure reported for them, or null where the file wasn't recognized or the cycle wasn't ready.
    """
    keys = ["run_id", "supplier_id"]
    return (
        folded_results.join(results.select(*keys).distinct(), keys, "left_anti")
        .groupBy(*keys)
        .agg(F.count_distinct("employee_id").alias("employees"), F.count_if(F.col("status") != STATUS_OK).alias("divergent_rows"))
        .join(errors.select(*keys, "code"), keys, "left")
        .select(*keys, "code", "employees", "divergent_rows")
    )


def unassigned_lives(headers: DataFrame, invoice_rows: DataFrame) -> DataFrame:
    """Lines with a family certificate but no usable employee number, and the employee whom the family points to.

    A family is the part of a certificate before the slash. ``candidates`` counts the employees on its lines
    in all of the employer's invoices of the same supplier; only a single one settles whose the life is.
    """
    place = F.array_min(
        F.transform("header_cells", lambda c, i: F.when(F.coalesce(cell_norm(c) == CERTIFICATE_HEADER, F.lit(False)), i))
    )
    places = headers.select("file_id", place.alias("_place")).where("_place is not null")
    cell = F.get("cells", F.col("_place"))
    text = F.when(cell["kind"] == "text", strip_space(cell["text"]))
    key = F.col("key_cell")
    family = ["employer", "supplier_id", "family"]
    lines = (
        invoice_rows.where("truthy_rule")
        .join(places, "file_id")
        .withColumn("certificate", text)
        .where(F.col("certificate").rlike("^[0-9]+/[0-9]+$"))
        .withColumn("family", F.substring_index("certificate", "/", 1))
        .withColumn("employer", employer_of(F.col("run_id")))
    )
    known = lines.where(is_numeric_nonzero(key)).groupBy(*family).agg(
        F.count_distinct(to_key(key)).alias("candidates"), F.min(to_key(key)).alias("_employee")
    )
    return (
        lines.where(~is_numeric(key) | F.coalesce(key["num"] == 0, F.lit(False)))
        .join(known, family, "left")
        .select(
            "file_id",
            "run_id",
            "supplier_id",
            "row_no",
            "certificate",
            F.coalesce("candidates", F.lit(0)).alias("candidates"),
            F.when(F.col("candidates") == 1, F.col("_employee")).alias("employee_id"),
            convertible_money(F.col("deduction_cell")).alias("deduction"),
        )
    )


def amounts_out_of_range(invoice_rows: DataFrame, ledger_key_rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """Amounts of invoices and ledgers that are too large for money, in rows with an employee number.

    The audit can't count them, so a result that rests on one is wrong until the file is corrected.
    """
    ids = ["file_id", "run_id", "supplier_id", "row_no"]
    role = lambda name, cell: F.struct(F.lit(name).alias("role"), cell.alias("cell"))
    billed = invoice_rows.where(is_numeric_nonzero(F.col("key_cell"))).select(
        *ids, F.array(role("deduction", F.col("deduction_cell")), role("cost", F.col("cost_cell"))).alias("amounts")
    )
    places = blocks.select("file_id", "supplier_id", "invoice_col", "deduction_col", "cost_col")
    expected = ledger_key_rows.join(places, "file_id").select(
        *ids,
        F.array(*(role(f"expected_{n}", cell_at(F.col("cells"), F.col(f"{n}_col"))) for n in ("invoice", "deduction", "cost"))).alias(
            "amounts"
        ),
    )
    found = F.explode(F.filter("amounts", lambda a: F.coalesce(beyond_money(a["cell"]), F.lit(False))))
    return billed.unionByName(expected).select(*ids, found.alias("a")).select(
        *ids, F.col("a.role").alias("role"), F.col("a.cell.num").alias("amount")
    )
