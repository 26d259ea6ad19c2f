"""Cross-cycle views: months, employers, suppliers and employees over time.

Calendar comparisons join a table with itself on ``month_index - 1``; every
join key includes the employer or employee, so no key gathers a large share
of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..catalog import STATUS_INVOICE_ONLY, STATUS_LEDGER_ONLY, STATUS_OK, STATUS_VALUE_MISMATCH
from ..functions.periods import employer_of, month_index, period_from_index, period_of
from ..schemas import MONEY, MONEY_SUM


def with_period(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("employer", employer_of(F.col("run_id")))
        .withColumn("period", period_of(F.col("run_id")))
        .withColumn("_month", month_index(F.col("period")))
    )


def monthly_supplier_totals(results: DataFrame) -> DataFrame:
    ok = F.col("status") == STATUS_OK
    return (
        results.withColumn("period", period_of(F.col("run_id")))
        .groupBy("supplier_id", "period")
        .agg(
            F.count_distinct("run_id").alias("cycles"),
            F.count(F.lit(1)).alias("result_rows"),
            F.count_if(ok).alias("ok_count"),
            F.count_if(~ok).alias("divergent_count"),
            F.sum("billed_deduction").cast(MONEY_SUM).alias("billed_total"),
            F.sum("expected_deduction").cast(MONEY_SUM).alias("expected_total"),
        )
    )


def employer_month_over_month(summary: DataFrame) -> DataFrame:
    cur = with_period(summary).select("employer", "supplier_id", "period", "_month", "billed_total")
    prev = cur.select(
        "employer",
        "supplier_id",
        (F.col("_month") + 1).alias("_month"),
        F.col("billed_total").alias("previous_billed_total"),
    )
    return cur.join(prev, ["employer", "supplier_id", "_month"], "left").select(
        "employer",
        "supplier_id",
        "period",
        "billed_total",
        "previous_billed_total",
        (F.col("billed_total") - F.col("previous_billed_total")).cast(MONEY_SUM).alias("change"),
    )


def employee_billing_changes(totals: DataFrame) -> DataFrame:
    """``totals``: loader rows ``run_id, supplier_id, employee_id, billed_deduction, covered_lives``."""
    cur = with_period(totals).select(
        "employer", "supplier_id", "employee_id", "period", "_month", "billed_deduction", "covered_lives"
    )
    prev = cur.select(
        "employer",
        "supplier_id",
        "employee_id",
        (F.col("_month") + 1).alias("_month"),
        F.col("billed_deduction").alias("previous_deduction"),
        F.col("covered_lives").alias("previous_lives"),
    )
    return (
        cur.join(prev, ["employer", "supplier_id", "employee_id", "_month"])
        .where(F.col("billed_deduction") != F.col("previous_deduction"))
        .select(
            "employer",
            "supplier_id",
            "employee_id",
            "period",
            "previous_deduction",
            F.col("billed_deduction").alias("current_deduction"),
            (F.col("billed_deduction") - F.col("previous_deduction")).cast(MONEY).alias("change"),
            "previous_lives",
            F.col("covered_lives").alias("current_lives"),
        )
    )


def recurring_divergences(results: DataFrame, min_months: int = 2) -> DataFrame:
    """Streaks of consecutive divergent calendar months per employee and supplier."""
    months = (
        with_period(results)
        .groupBy("employer", "supplier_id", "employee_id", "_month")
        .agg(F.max(F.col("status") != STATUS_OK).alias("_divergent"))
        .where("_divergent")
    )
    w = Window.partitionBy("employer", "supplier_id", "employee_id").orderBy("_month")
    islands = months.withColumn("_island", F.col("_month") - F.row_number().over(w))
    return (
        islands.groupBy("employer", "supplier_id", "employee_id", "_island")
        .agg(F.min("_month").alias("_first"), F.max("_month").alias("_last"), F.count(F.lit(1)).alias("months"))
        .where(F.col("months") >= min_months)
        .select(
            "employer",
            "supplier_id",
            "employee_id",
            period_from_index(F.col("_first")).alias("first_period"),
            period_from_index(F.col("_last")).alias("last_period"),
            F.col("months").cast("int").alias("months"),
        )
    )


def _span(df: DataFrame, amount: str, out: str) -> DataFrame:
    return (
        with_period(df)
        .groupBy("employer", "supplier_id", "employee_id")
        .agg(
            F.count_distinct("_month").alias("months"),
            F.min("_month").alias("_first"),
            F.max("_month").alias("_last"),
            F.sum(amount).cast(MONEY_SUM).alias(out),
        )
        .select(
            "employer",
            "supplier_id",
            "employee_id",
            "months",
            period_from_index(F.col("_first")).alias("first_period"),
            period_from_index(F.col("_last")).alias("last_period"),
            out,
        )
    )


def employees_missing_from_ledger(results: DataFrame) -> DataFrame:
    rows = results.where(F.col("expected_invoice").isNull() & (F.col("status") != STATUS_OK))
    return _span(rows, "billed_deduction", "billed_total")


def ledger_only_enrollments(results: DataFrame) -> DataFrame:
    rows = results.where((F.col("status") == STATUS_LEDGER_ONLY) & F.col("covered_lives").isNull())
    return _span(rows, "expected_deduction", "expected_total")


def employer_scorecard(results: DataFrame, errors: DataFrame) -> DataFrame:
    r = results.withColumn("employer", employer_of(F.col("run_id"))).groupBy("employer").agg(
        F.count_distinct("run_id").alias("cycles"),
        F.count(F.lit(1)).alias("result_rows"),
        F.count_if(F.col("status") != STATUS_OK).alias("divergent_rows"),
        F.sum((F.col("billed_deduction") - F.col("expected_deduction"))).cast(MONEY_SUM).alias("net_total"),
    )
    e = (
        errors.where(F.col("supplier_id").isNotNull())
        .withColumn("employer", employer_of(F.col("run_id")))
        .groupBy("employer")
        .agg(F.count(F.lit(1)).alias("failed_suppliers"))
    )
    anyone = errors.select(employer_of(F.col("run_id")).alias("employer")).unionByName(
        results.select(employer_of(F.col("run_id")).alias("employer"))
    ).distinct()
    return anyone.join(r, "employer", "left").join(e, "employer", "left").select(
        "employer",
        F.coalesce("cycles", F.lit(0)).alias("cycles"),
        F.coalesce("failed_suppliers", F.lit(0)).alias("failed_suppliers"),
        F.coalesce("result_rows", F.lit(0)).alias("result_rows"),
        F.coalesce("divergent_rows", F.lit(0)).alias("divergent_rows"),
        F.when(F.coalesce("result_rows", F.lit(0)) > 0, F.col("divergent_rows") / F.col("result_rows"))
        .cast("double")
        .alias("divergence_rate"),
        "net_total",
    )


def supplier_scorecard(results: DataFrame, errors: DataFrame) -> DataFrame:
    s = F.col("status")
    r = results.groupBy("supplier_id").agg(
        F.count_distinct("run_id").alias("cycles_ok"),
        F.count_if(s == STATUS_INVOICE_ONLY).alias("invoice_only"),
        F.count_if(s == STATUS_LEDGER_ONLY).alias("ledger_only"),
        F.count_if(s == STATUS_VALUE_MISMATCH).alias("value_mismatch"),
        F.sum("billed_deduction").cast(MONEY_SUM).alias("billed_total"),
        F.sum("expected_deduction").cast(MONEY_SUM).alias("expected_total"),
    )
    e = errors.where(F.col("supplier_id").isNotNull()).groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("cycles_failed")
    )
    ids = (
        results.select("supplier_id")
        .unionByName(errors.where(F.col("supplier_id").isNotNull()).select("supplier_id"))
        .distinct()
    )
    zero = F.lit(0).cast(MONEY_SUM)
    return ids.join(r, "supplier_id", "left").join(e, "supplier_id", "left").select(
        "supplier_id",
        F.coalesce("cycles_ok", F.lit(0)).alias("cycles_ok"),
        F.coalesce("cycles_failed", F.lit(0)).alias("cycles_failed"),
        F.coalesce("invoice_only", F.lit(0)).alias("invoice_only"),
        F.coalesce("ledger_only", F.lit(0)).alias("ledger_only"),
        F.coalesce("value_mismatch", F.lit(0)).alias("value_mismatch"),
        F.coalesce("billed_total", zero).alias("billed_total"),
        F.coalesce("expected_total", zero).alias("expected_total"),
    )


def new_and_departed_employees(ledger_keys: DataFrame) -> DataFrame:
    """``ledger_keys``: ``run_id, employee_id`` of each cycle's winning ledger rows."""
    ids = with_period(ledger_keys).select("employer", "_month", "employee_id").distinct()
    cycles = ids.select("employer", "_month").distinct()
    with_prev = cycles.join(
        cycles.select("employer", (F.col("_month") + 1).alias("_month")), ["employer", "_month"], "left_semi"
    )
    cur = ids.join(with_prev, ["employer", "_month"], "left_semi")
    prev = ids.select("employer", (F.col("_month") + 1).alias("_month"), "employee_id").join(
        with_prev, ["employer", "_month"], "left_semi"
    )
    joined = cur.join(prev, ["employer", "_month", "employee_id"], "left_anti").withColumn("change", F.lit("joined"))
    left = prev.join(cur, ["employer", "_month", "employee_id"], "left_anti").withColumn("change", F.lit("left"))
    return joined.unionByName(left).select(
        "employer", period_from_index(F.col("_month")).alias("period"), "employee_id", "change"
    )


def ledger_blocks_without_invoice(ledger_rows: DataFrame, routed: DataFrame) -> DataFrame:
    """``ledger_rows``: load_ledger rows; suppliers payroll expects but nobody invoiced."""
    slots = routed.where(F.col("slot").isNotNull()).select("run_id", F.col("slot").alias("supplier_id")).distinct()
    return (
        ledger_rows.join(slots, ["run_id", "supplier_id"], "left_anti")
        .groupBy("run_id", "supplier_id")
        .agg(
            F.count_distinct(F.when(F.col("expected_deduction") != 0, F.col("employee_id"))).alias("employees"),
            F.sum("expected_deduction").cast(MONEY_SUM).alias("expected_total"),
        )
        .where(F.col("expected_total") != 0)
    )


def covered_lives_distribution(totals: DataFrame) -> DataFrame:
    per_value = totals.groupBy("supplier_id", "covered_lives").agg(F.count(F.lit(1)).alias("employees"))
    per_supplier = per_value.groupBy("supplier_id").agg(F.sum("employees").alias("_all"))
    return per_value.join(per_supplier, "supplier_id").select(
        "supplier_id", "covered_lives", "employees", (F.col("employees") / F.col("_all")).cast("double").alias("share")
    )


def cost_share_by_supplier(totals: DataFrame) -> DataFrame:
    out = (
        totals.withColumn("period", period_of(F.col("run_id")))
        .groupBy("supplier_id", "period")
        .agg(
            F.count_distinct("run_id").alias("cycles"),
            F.sum("billed_deduction").cast(MONEY).alias("deduction_total"),
            F.sum("billed_cost").cast(MONEY).alias("cost_total"),
        )
    )
    whole = F.col("cost_total") + F.col("deduction_total")
    return out.withColumn(
        "employer_share", F.when(whole != 0, (F.col("cost_total") / whole).cast("double"))
    )


def approx_distinct_employees(totals: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct (employer, employee) per supplier and month by a theta sketch.

    A sketch keeps ``2 ** log_entries`` hashes: counts below that are exact, larger
    ones are within about one percent.
    """
    who = F.concat_ws("|", employer_of(F.col("run_id")), F.col("employee_id").cast("string"))
    return totals.groupBy("supplier_id", period_of(F.col("run_id")).alias("period")).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(who, log_entries)).cast("long").alias("employees_estimate")
    )


def approx_deduction_quantiles(totals: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx(F.col("billed_deduction").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        totals.groupBy("supplier_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("supplier_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )
