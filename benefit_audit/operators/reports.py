"""Per-cycle reports: summaries, divergence lists, display formats and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..catalog import BUILT_IN_SUPPLIERS, STATUS_OK, display_name_expr
from ..functions.formatting import format_amount, format_reais, period_tag, report_date_text, status_label
from ..schemas import MONEY_SUM, RESULT_COLUMNS, TOLERANCE


def supplier_summary(results: DataFrame, tolerance: str = "0.05", keys: list[str] | None = None) -> DataFrame:
    """Per cycle and supplier: counts, totals, net difference and two alerts."""
    keys = keys or ["run_id", "supplier_id"]
    ok = F.col("status") == STATUS_OK
    out = results.groupBy(*keys).agg(
        F.count_if(F.col("expected_deduction") > 0).alias("employees"),
        F.count_if(ok).alias("ok_count"),
        F.count_if(~ok).alias("divergent_count"),
        F.sum("billed_deduction").cast(MONEY_SUM).alias("billed_total"),
        F.sum("expected_deduction").cast(MONEY_SUM).alias("expected_total"),
    )
    net = (F.col("billed_total") - F.col("expected_total")).cast(MONEY_SUM)
    return (
        out.withColumn("net_difference", net)
        .withColumn("has_divergences", F.col("divergent_count") > 0)
        .withColumn("net_out_of_tolerance", F.abs(F.col("net_difference")) > F.lit(tolerance).cast(TOLERANCE))
    )


def divergence_report(results: DataFrame) -> DataFrame:
    """Every non-OK row, repeats included."""
    return results.where(F.col("status") != STATUS_OK).select(
        "run_id",
        "supplier_id",
        "employee_id",
        "employee_name",
        "covered_lives",
        "expected_deduction",
        "billed_deduction",
        "difference",
        "status",
    )


def summary_display(summary: DataFrame, latest_requests: DataFrame, suppliers=BUILT_IN_SUPPLIERS) -> DataFrame:
    """The summary as the report shows it, amounts in reais, stamped with the report date."""
    dates = latest_requests.select("run_id", "report_date_used")
    return summary.join(dates, "run_id", "left").select(
        "run_id",
        display_name_expr(F.col("supplier_id"), suppliers).alias("supplier_name"),
        "employees",
        "ok_count",
        "divergent_count",
        format_reais(F.col("billed_total")).alias("billed"),
        format_reais(F.col("expected_total")).alias("expected"),
        format_reais(F.col("net_difference"), signed=True).alias("net"),
        report_date_text(F.col("report_date_used")).alias("report_date"),
    )


def divergence_display(divergences: DataFrame, suppliers=BUILT_IN_SUPPLIERS) -> DataFrame:
    """The divergence list with formatted amounts and human status labels."""
    return divergences.select(
        "run_id",
        display_name_expr(F.col("supplier_id"), suppliers).alias("supplier_name"),
        "employee_id",
        "employee_name",
        "covered_lives",
        format_amount(F.col("expected_deduction")).alias("expected"),
        format_amount(F.col("billed_deduction")).alias("billed"),
        format_amount(F.col("difference"), signed=True).alias("difference"),
        status_label(F.col("status")).alias("status_label"),
    )


def tolerance_sensitivity(results: DataFrame, tolerances=("0.01", "0.05", "0.10")) -> DataFrame:
    """OK counts per cycle and supplier at several tolerances."""
    tol = F.explode(F.array(*[F.lit(t).cast(TOLERANCE) for t in tolerances])).alias("tolerance")
    return (
        results.select("run_id", "supplier_id", "difference", tol)
        .groupBy("run_id", "supplier_id", "tolerance")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.abs(F.col("difference")) <= F.col("tolerance")).alias("ok_count"),
        )
    )


def top_divergent_cycles(summary: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (cycle, supplier) pairs with the largest absolute net difference."""
    order = [F.abs(F.col("net_difference")).desc(), F.col("run_id").asc(), F.col("supplier_id").asc()]
    top = summary.select("run_id", "supplier_id", "net_difference", "divergent_count").orderBy(*order).limit(n)
    # ``top`` holds at most n rows, so this window runs over n rows only.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "run_id",
        "supplier_id",
        "net_difference",
        "divergent_count",
    )


def largest_divergences(divergences: DataFrame, n: int = 20, spread: int = 64) -> DataFrame:
    """Per supplier, rows whose rank by absolute difference is at most ``n``, ties included.

    A row's rank is 1 plus the count of its supplier's rows with a strictly
    greater absolute difference. No task sorts a whole supplier:

    1. rows are ranked within ``spread`` hash buckets per supplier and only a
       bucket's top ``n`` survive (a row in the global top ``n`` is always in
       its bucket's top ``n``, and so is every row above it);
    2. the survivors' distinct magnitudes - at most ``spread * n`` per
       supplier, however many rows tie - get their rank from a running count;
    3. survivors are joined to the ranks of their magnitude.
    """
    mag = F.abs(F.col("difference"))
    bucket = F.pmod(F.xxhash64("run_id", "employee_id", "employee_name", "difference", "status"), F.lit(spread))
    survivors = (
        divergences.withColumn("_mag", mag)
        .withColumn("_bucket", bucket)
        .withColumn("_local", F.rank().over(Window.partitionBy("supplier_id", "_bucket").orderBy(F.col("_mag").desc())))
        .where(F.col("_local") <= n)
    )
    above = Window.partitionBy("supplier_id").orderBy(F.col("_mag").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        survivors.groupBy("supplier_id", "_mag")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("rank", (F.coalesce(F.sum("_rows").over(above), F.lit(0)) + 1).cast("int"))
        .where(F.col("rank") <= n)
        .select("supplier_id", "_mag", "rank")
    )
    return survivors.join(ranks, ["supplier_id", "_mag"]).select(
        "supplier_id",
        "rank",
        "run_id",
        "employee_id",
        "employee_name",
        "difference",
        "status",
    )


def spot_check_sample(results: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A sample of OK rows; the same seed gives the same rows, however the input is split.

    A row is drawn by a hash of the seed, its values and its number among identical rows.
    """
    copy = F.row_number().over(Window.partitionBy(*results.columns).orderBy(F.lit(0)))
    draw = F.pmod(F.xxhash64(F.lit(seed), *results.columns, "copy"), F.lit(1 << 30)) / (1 << 30)
    return (
        results.where(F.col("status") == STATUS_OK)
        .withColumn("copy", copy)
        .where(draw < fraction)
        .select(
            "run_id",
            "supplier_id",
            "employee_id",
            "employee_name",
            "expected_deduction",
            "billed_deduction",
            "difference",
            "status",
        )
    )


def export_parts(succeeded: DataFrame, requests: DataFrame) -> DataFrame:
    """``period, run_id`` of the requested cycles in which a supplier succeeded: the partitions of their export."""
    return requests.join(succeeded.select("run_id"), "run_id", "left_semi").select(
        period_tag(F.col("report_date_used")).alias("period"), "run_id"
    )


def export_rows(results: DataFrame, requests: DataFrame, suppliers=BUILT_IN_SUPPLIERS) -> DataFrame:
    """Result rows tagged with the supplier's display name and the request's period.

    ``requests`` holds one row per exported cycle: ``run_id, report_date_used``.
    """
    return results.join(requests.select("run_id", "report_date_used"), "run_id").select(
        display_name_expr(F.col("supplier_id"), suppliers).alias("supplier_name"),
        *RESULT_COLUMNS,
        period_tag(F.col("report_date_used")).alias("period"),
    )
