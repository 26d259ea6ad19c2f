"""What happens after an audit: corrections for payroll, payment checks, reading reports, repeated runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..catalog import BUILT_IN_SUPPLIERS, LEDGER_SLOT, LEDGER_SUBHEADERS, STATUS_OK, display_name_expr, supplier_ids
from ..functions.cells import cell_at, cell_norm, convertible_money, is_numeric_nonzero, numeric_or_zero
from ..functions.formatting import status_label
from ..functions.periods import employer_of
from ..schemas import MONEY, MONEY_SUM, TOLERANCE


def payroll_corrections(results: DataFrame, tolerance: str = "0.05") -> DataFrame:
    """How much to deduct (positive) or refund per employee and cycle so that deductions match the bills.

    Repeated ledger rows add up on the expected side, while the bill they all
    repeat counts once. Gaps within ``tolerance`` need no correction.
    """
    gaps = results.groupBy("run_id", "supplier_id", "employee_id").agg(
        F.bround(F.max("billed_deduction") - F.sum("expected_deduction"), 4).alias("gap")
    )
    return (
        gaps.where(F.abs("gap") > F.lit(tolerance).cast(TOLERANCE))
        .groupBy("run_id", "employee_id")
        .agg(
            F.array_sort(F.collect_set("supplier_id")).alias("suppliers"),
            F.sum("gap").cast(MONEY_SUM).alias("correction"),
        )
    )


def invoice_payment_check(
    results: DataFrame, invoice_rows: DataFrame, ledger_rows: DataFrame, tolerance: str = "0.05"
) -> DataFrame:
    """Each reconciled invoice's full amount, deductions and employer cost, against what payroll expects.

    Every line with a valid key counts, also those without a deduction; amounts
    that cannot be read count as 0.
    """
    keys = ["run_id", "supplier_id"]
    amount = lambda cell: F.coalesce(convertible_money(F.col(cell)), F.lit(0).cast(MONEY))
    billed = (
        invoice_rows.where(is_numeric_nonzero(F.col("key_cell")))
        .groupBy(*keys)
        .agg(F.sum(amount("deduction_cell") + amount("cost_cell")).cast(MONEY_SUM).alias("billed"))
    )
    expected = ledger_rows.groupBy(*keys).agg(F.sum("expected_invoice").cast(MONEY_SUM).alias("expected"))
    zero = F.lit(0).cast(MONEY_SUM)
    return (
        results.select(*keys)
        .distinct()
        .join(billed, keys, "left")
        .join(expected, keys, "left")
        .select(*keys, F.coalesce("billed", zero).alias("billed_invoice"), F.coalesce("expected", zero).alias("expected_invoice"))
        .withColumn("difference", (F.col("billed_invoice") - F.col("expected_invoice")).cast(MONEY_SUM))
        .withColumn("matches", F.abs("difference") <= F.lit(tolerance).cast(TOLERANCE))
    )


def unaudited_blocks(headers: DataFrame, suppliers=BUILT_IN_SUPPLIERS) -> DataFrame:
    """``file_id, run_id, benefit, deduction_col`` for ledger blocks that carry no registered supplier's label.

    A block is a titled header cell above a cell naming an invoice amount; it
    reaches up to the next titled cell. ``deduction_col`` is null when the block has none.
    """
    invoice, deduction, _ = LEDGER_SUBHEADERS
    ledgers = headers.where((F.col("slot") == LEDGER_SLOT) & F.col("below_cells").isNotNull()).select(
        "file_id", "run_id", "header_cells", F.col("below_cells").alias("below")
    )
    titled = F.transform("header_cells", lambda c, i: F.when(cell_norm(c) != "", i + 1))
    starts = ledgers.withColumn("titles", F.filter(titled, lambda p: p.isNotNull()))
    spans = F.transform(
        "titles",
        lambda p, n: F.struct(p.alias("start"), F.coalesce(F.get("titles", n + 1), F.size("below") + 1).alias("until")),
    )
    blocks = starts.withColumn("span", F.explode(spans)).withColumn("title", cell_at(F.col("header_cells"), F.col("span.start")))
    found = F.transform(
        "below",
        lambda c, i: F.when(
            (i + 1 >= F.col("span.start")) & (i + 1 < F.col("span.until")) & cell_norm(c).contains(deduction), i + 1
        ),
    )
    blocks = blocks.where(cell_norm(cell_at(F.col("below"), F.col("span.start"))).contains(invoice))
    for s in suppliers:
        blocks = blocks.where(~F.lower("title.text").contains(s.ledger_label))
    return blocks.select("file_id", "run_id", cell_norm(F.col("title")).alias("benefit"), F.array_min(found).alias("deduction_col"))


def unaudited_benefits(blocks: DataFrame, ledger_key_rows: DataFrame) -> DataFrame:
    """Per benefit that nobody audits: employers, cycles and the total that payroll deducts."""
    spread = blocks.groupBy("benefit").agg(
        F.count_distinct(employer_of(F.col("run_id"))).alias("employers"), F.count_distinct("run_id").alias("cycles")
    )
    deducted = (
        ledger_key_rows.select("file_id", "cells")
        .join(blocks, "file_id")
        .groupBy(F.col("benefit").alias("of_benefit"))
        .agg(F.sum(numeric_or_zero(cell_at(F.col("cells"), F.col("deduction_col")))).cast(MONEY_SUM).alias("total"))
    )
    return spread.join(deducted, F.col("benefit") == F.col("of_benefit"), "left").select(
        "benefit", "employers", "cycles", F.coalesce("total", F.lit(0).cast(MONEY_SUM)).alias("deducted_total")
    )


def ordered_cycle_report(matched: DataFrame, suppliers=BUILT_IN_SUPPLIERS) -> DataFrame:
    """All result rows numbered in reading order within their cycle.

    ``matched`` has ``ledger_row``, the sheet row that repeated employees are
    ordered by. A cycle holds one ledger and one invoice for each supplier, each
    limited to the rows of a worksheet, so one task can order it.
    """
    by_priority = F.array(*map(F.lit, supplier_ids(sorted(suppliers, key=lambda s: s.priority))))
    reading = Window.partitionBy("run_id").orderBy(
        F.array_position(by_priority, F.col("supplier_id")), "employee_id", "ledger_row"
    )
    return matched.select(
        "run_id",
        F.row_number().over(reading).cast("long").alias("line_no"),
        display_name_expr(F.col("supplier_id"), suppliers).alias("supplier_name"),
        "employee_id",
        "employee_name",
        "expected_deduction",
        "expected_invoice",
        "expected_cost",
        "billed_deduction",
        "billed_cost",
        "covered_lives",
        "difference",
        status_label(F.col("status")).alias("status_label"),
    )


def rerun_changes(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Employees whose divergence appeared or was resolved since the cycle's previous request.

    Only suppliers with results in both requests are compared.
    """
    before = F.lag("request_id").over(Window.partitionBy("run_id").orderBy("requested_at", "request_id"))
    steps = requests.select("run_id", "request_id", before.alias("previous_request_id")).where("previous_request_id is not null")
    reconciled = results.select("request_id", "supplier_id").distinct()
    earlier = reconciled.withColumnRenamed("request_id", "previous_request_id")
    compared = steps.join(reconciled, "request_id").join(earlier, ["previous_request_id", "supplier_id"])
    # Each request is looked at twice, against the one before it and the one after it, in one pass over its rows.
    sides = F.explode(
        F.array(
            F.struct(F.col("request_id").alias("of_request"), F.lit(True).alias("now")),
            F.struct(F.col("previous_request_id").alias("of_request"), F.lit(False).alias("now")),
        )
    )
    compared = compared.withColumn("side", sides).select("*", "side.*").drop("side")
    divergent = results.where(F.col("status") != STATUS_OK).select(
        F.col("request_id").alias("of_request"), "supplier_id", "employee_id"
    )
    keys = ["request_id", "previous_request_id", "run_id", "supplier_id", "employee_id"]
    both = divergent.join(compared, ["of_request", "supplier_id"]).groupBy(*keys).agg(
        F.max("now").alias("now"), F.min("now").alias("always")
    )
    return both.where("now = always").select(*keys, F.when(F.col("now"), "appeared").otherwise("resolved").alias("change"))


def invoice_revisions(routed: DataFrame, status: DataFrame, totals: DataFrame) -> DataFrame:
    """What each usable invoice changed against the usable upload of its cycle and supplier before it, per employee.

    ``status`` has the failure ``code`` of each invoice file, null for usable ones. Employees billed alike are left out.
    """
    in_order = Window.partitionBy("run_id", "slot").orderBy("arrived_at", "path", "file_id")
    usable = routed.join(status.where("code is null"), "file_id", "left_semi")
    pairs = (
        usable.withColumn("previous_file_id", F.lag("file_id").over(in_order))
        .where("previous_file_id is not null")
        .select("file_id", "previous_file_id", "run_id", F.col("slot").alias("supplier_id"))
    )
    billed = {"billed_deduction": "deduction", "billed_cost": "cost", "covered_lives": "lives"}
    side = lambda name: totals.select(
        F.col("file_id").alias("of_file"), "employee_id", *(F.col(c).alias(f"{name}_{to}") for c, to in billed.items())
    )
    keys = [*pairs.columns, "employee_id"]
    now = pairs.join(side("current"), F.col("file_id") == F.col("of_file")).drop("of_file")
    before = pairs.join(side("previous"), F.col("previous_file_id") == F.col("of_file")).drop("of_file")
    alike = F.lit(True)
    for to in billed.values():
        alike &= F.col(f"previous_{to}").eqNullSafe(F.col(f"current_{to}"))
    change = (
        F.when(F.col("previous_lives").isNull(), "added").when(F.col("current_lives").isNull(), "removed").otherwise("changed")
    )
    return now.join(before, keys, "full_outer").where(~alike).select(
        *keys, change.alias("change"), *(f"{name}_{to}" for to in billed.values() for name in ("previous", "current"))
    )
