"""Batch jobs: one function per report, each taking ``(spark, folder)``.

``folder`` holds the intake tables as Parquet (``intake_files``,
``sheet_rows``, ``audit_requests``). Each job returns a DataFrame; jobs whose
purpose is to persist something (decoded grids, results, errors, exports,
request outcomes) write it under the shared work folder and return what they
wrote, read back.

The monthly audit's results and errors are written once per input snapshot
and every report that builds on them reads the written tables, the way a
scheduled audit job feeds downstream reports.
"""

from __future__ import annotations

import hashlib
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import (
    BUILT_IN_SUPPLIERS,
    LEDGER_SHEET,
    LEDGER_SLOT,
    expected_sheet_expr,
    supplier_catalog,
    with_known_layout,
)
from ..functions.folding import fold
from ..operators import cooperative, followups, layout, ledger, lines, loaders, remedies, reports, requests, routing, trends
from ..schemas import ERROR_COLUMNS, ERROR_SCHEMA, RESULT_COLUMNS, RESULT_SCHEMA, SHEET_ROWS
from ..sources import folders, storage, tables
from ..sources.grids import Grids, stage_decoded, stage_uploads
from ..sources.storage import Stager
from ..sources.workbooks import decode_status, decoded_rows
from .audit import CycleAudit, FileAudit
from .requests import RequestAudit, RequestProcessor


class Workspace:
    """Lazily built inputs and shared stages of the jobs over one folder."""

    def __init__(self, spark: SparkSession, folder: str, suppliers=BUILT_IN_SUPPLIERS):
        self.spark = spark
        self.folder = folder
        self.suppliers = suppliers

    @cached_property
    def stage(self) -> Stager:
        """Stages named after the input snapshot, shared by every job over the same inputs."""
        return Stager(self.spark, storage.job_dir(self.spark, "stage", self.snapshot), reuse=True)

    @cached_property
    def intake(self) -> DataFrame:
        return tables.read_intake(self.spark, self.folder)

    @cached_property
    def routed(self) -> DataFrame:
        return self.stage(routing.route_files(self.intake, self.suppliers), "routed_all")

    @cached_property
    def grids(self) -> Grids:
        return Grids.from_folder(self.spark, self.folder)

    @cached_property
    def cycle(self) -> CycleAudit:
        return CycleAudit(self.routed, self.grids, self.stage.sub("cycle"), self.suppliers)

    @cached_property
    def all_files(self) -> FileAudit:
        """Per-file artifacts of every routed file, winning or not."""
        return FileAudit(self.routed, self.grids, self.stage.sub("all_files"), self.suppliers)

    @cached_property
    def requests(self) -> DataFrame:
        return self.stage(requests.dedupe_requests(tables.read_requests(self.spark, self.folder)), "requests")

    @cached_property
    def snapshot(self) -> str:
        return self._key("intake_files", "sheet_rows", "audit_requests")

    @cached_property
    def intake_snapshot(self) -> str:
        """Names the uploads only, for results that outlive a growing request feed."""
        return self._key("intake_files", "sheet_rows")

    def _key(self, *names: str) -> str:
        paths = [tables.table_path(self.folder, n) for n in names]
        return storage.snapshot_key(self.spark, *paths, rules=repr(self.suppliers))

    def audit_tables(self) -> tuple[DataFrame, DataFrame]:
        """The monthly audit's results (partitioned by cycle) and errors, written once per snapshot."""
        root = storage.job_dir(self.spark, "audit", self.snapshot)
        res_path, err_path = f"{root}/results", f"{root}/errors"
        if not (storage.is_complete(self.spark, res_path) and storage.is_complete(self.spark, err_path)):
            storage.write_table(self.cycle.errors, err_path)
            storage.write_table(self.cycle.results, res_path, partition_by=["run_id"])
        results = self.spark.read.schema(RESULT_SCHEMA).parquet(res_path).select(*RESULT_COLUMNS)
        errors = self.spark.read.schema(ERROR_SCHEMA).parquet(err_path).select(*ERROR_COLUMNS)
        return results, errors

    @cached_property
    def results(self) -> DataFrame:
        return self.audit_tables()[0]

    @cached_property
    def errors(self) -> DataFrame:
        return self.audit_tables()[1]

    @cached_property
    def summary(self) -> DataFrame:
        return reports.supplier_summary(self.results)

    def loader(self, slot: str) -> DataFrame:
        """One supplier's loader, which reads that supplier's files and sheet alone."""
        spec = next(s for s in self.suppliers if s.supplier_id == slot)
        files = self.cycle.files.routed.where(F.col("slot") == slot)
        grids = replace(self.grids, rows=self.grids.rows.where(F.col("sheet") == spec.sheet))
        f = FileAudit(files, grids, self.stage.sub(f"loader_{slot}"), (spec,))
        return loaders.loader_totals(f.totals_by_file, f.invoice_status, self.cycle.winners, slot)

    @cached_property
    def all_loaders(self) -> DataFrame:
        """Rows of every built-in loader, tagged with the supplier."""
        f = self.cycle.files
        files = (
            self.cycle.winners.where(F.col("slot") != LEDGER_SLOT)
            .select("run_id", "file_id")
            .join(f.invoice_status.where(F.col("code").isNull()).select("file_id"), "file_id", "left_semi")
        )
        return f.totals_by_file.drop("run_id").join(files, "file_id").select(
            "run_id", "supplier_id", "employee_id", "billed_deduction", "billed_cost", "covered_lives"
        )


class FolderWorkspace(Workspace):
    """The same inputs and stages over a plain folder of uploaded files, without an intake table."""

    @cached_property
    def snapshot(self) -> str:
        return storage.snapshot_key(self.spark, self.folder, rules=repr(self.suppliers))

    @cached_property
    def uploads(self) -> DataFrame:
        """Every file with a number, which only stays the same once it is written."""
        uploads = folders.read_uploads(self.spark, self.folder)
        return self.stage(uploads.withColumn("file_id", F.monotonically_increasing_id()), "uploads")

    @cached_property
    def intake(self) -> DataFrame:
        return self.uploads.select(*tables.INTAKE_META)

    @cached_property
    def grids(self) -> Grids:
        decoded = stage_uploads(self.spark, self.folder, self.uploads, f"{self.stage.root}/decoded")
        return Grids.from_parts(self.spark.createDataFrame([], SHEET_ROWS), decoded)


def _written(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written as the table at ``path`` and read back."""
    storage.write_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def supplier_catalog_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The registered suppliers by priority, with how they are recognised and the cycles that hold a file of theirs."""
    ws = Workspace(spark, folder)
    cycles = ws.routed.groupBy(F.col("slot").alias("supplier_id")).agg(F.count_distinct("run_id").alias("cycles"))
    return supplier_catalog(spark, ws.suppliers).join(cycles, "supplier_id", "left").select(
        "supplier_id",
        "priority",
        F.col("keywords").alias("routing_words"),
        "ledger_label",
        "sheet",
        "display_name",
        F.coalesce("cycles", F.lit(0)).cast("long").alias("cycles"),
    )


# --- intake -----------------------------------------------------------------


def route_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every uploaded file with its slot: ledger, a supplier, or none."""
    return routing.route_files(tables.read_intake(spark, folder)).select("file_id", "run_id", "file_name", "slot")


def unrecognized_files(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads no routing rule accepts, for the analyst to rename or remove."""
    return routing.unrecognized_files(routing.route_files(tables.read_intake(spark, folder)))


def latest_file_per_slot(spark: SparkSession, folder: str) -> DataFrame:
    """The file each cycle uses per slot: the latest upload wins."""
    return routing.latest_file_per_slot(routing.route_files(tables.read_intake(spark, folder)))


def cycle_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each cycle can run: a ledger and at least one invoice."""
    return routing.cycle_readiness(routing.route_files(tables.read_intake(spark, folder))).select(
        "run_id", "invoice_slots", "has_ledger", "unrecognized", "ready"
    )


def superseded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads replaced by a later file of the same cycle and slot."""
    return routing.superseded_files(routing.route_files(tables.read_intake(spark, folder)))


def late_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Files that arrived more than ten days after their month closed."""
    return routing.late_uploads(routing.route_files(tables.read_intake(spark, folder)))


def decode_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Decode stored workbook bytes into typed sheet rows (written as a staged table)."""
    return decoded_rows(stage_decoded(spark, folder))


def unreadable_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Stored files whose bytes are not a readable workbook, with the reason."""
    status = decode_status(stage_decoded(spark, folder))
    return status.where(~F.col("readable")).select("file_id", "run_id", "problem")


def workbook_sheet_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Sheets of every decoded workbook with their row counts."""
    grids = Grids.from_folder(spark, folder)
    routed = routing.route_files(tables.read_intake(spark, folder)).select("file_id", "slot")
    per_sheet = grids.rows.groupBy("file_id", "run_id", "sheet").agg(
        F.count(F.lit(1)).alias("rows"), F.max("row_no").alias("last_row")
    )
    return per_sheet.join(routed, "file_id", "left").select(
        "file_id",
        "run_id",
        "slot",
        "sheet",
        "rows",
        "last_row",
        F.coalesce(F.col("sheet") == expected_sheet_expr(F.col("slot")), F.lit(False)).alias("expected"),
    )


# --- requests ---------------------------------------------------------------


def dedupe_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request, repeated deliveries removed, defaults applied."""
    return requests.dedupe_requests(tables.read_requests(spark, folder))


def stale_results(spark: SparkSession, folder: str) -> DataFrame:
    """Cycles whose last request predates one of their files."""
    reqs = requests.dedupe_requests(tables.read_requests(spark, folder))
    return requests.stale_results(reqs, routing.route_files(tables.read_intake(spark, folder)))


def request_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that could not run because the cycle was incomplete when requested."""
    reqs = requests.dedupe_requests(tables.read_requests(spark, folder))
    return requests.request_backlog(reqs, routing.route_files(tables.read_intake(spark, folder)))


# --- layout -----------------------------------------------------------------


def locate_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Expected sheet and header row of every routed workbook."""
    return Workspace(spark, folder).all_files.headers.select("file_id", "run_id", "slot", "sheet_found", "header_row")


def resolve_invoice_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Key, deduction and cost column positions of every invoice header."""
    return Workspace(spark, folder).all_files.invoice_layouts.select(
        "file_id", "run_id", "slot", "key_col", "deduction_col", "cost_col", "first_data_row", "missing"
    )


def resolve_ledger_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Each supplier's block and sub-columns in every ledger header."""
    return Workspace(spark, folder).all_files.ledger_blocks.drop("header_row")


def header_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct header rows per slot across files, to spot layout drift."""
    ws = Workspace(spark, folder)
    return layout.header_variants(ws.all_files.headers, ws.routed)


# --- lines and ledger rows of winning files ----------------------------------


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Covered-life lines of each cycle's winning invoices."""
    return Workspace(spark, folder).cycle.files.invoice_lines


def dropped_lines_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows of winning invoices that are not covered lives, with the reason."""
    return lines.dropped_lines(Workspace(spark, folder).cycle.files.invoice_rows)


def bad_number_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable amounts of winning Bradesco-style invoices, written as their own table."""
    ws = Workspace(spark, folder)
    q = lines.bad_number_quarantine(ws.cycle.files.invoice_rows)
    return _written(q, storage.job_dir(spark, "quarantine", ws.snapshot))


def repeated_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Identical covered-life lines repeated within one winning invoice."""
    f = Workspace(spark, folder).cycle.files
    return lines.repeated_lines(f.invoice_rows, f.line_flags)


def invoice_footer_check(spark: SparkSession, folder: str) -> DataFrame:
    """Footer total of each winning invoice against the sum of its lines."""
    ws = Workspace(spark, folder)
    return lines.footer_check(ws.cycle.files.invoice_layouts, ws.grids.rows)


def zero_deduction_lives(spark: SparkSession, folder: str) -> DataFrame:
    """Lives billed with a zero deduction and the cost dropped with them."""
    return lines.zero_deduction_lives(Workspace(spark, folder).cycle.files.invoice_rows)


def load_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Expected amounts per ledger row and supplier block of each cycle's winning ledger."""
    return Workspace(spark, folder).cycle.files.ledger_rows.select(
        "run_id",
        "supplier_id",
        "row_no",
        "employee_id",
        "employee_name",
        "expected_invoice",
        "expected_deduction",
        "expected_cost",
    )


def duplicate_ledger_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Employees listed more than once in a cycle's ledger."""
    return ledger.duplicate_ledger_rows(Workspace(spark, folder).cycle.files.ledger_key_rows)


def name_conflicts_in_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Employee keys with different names across an employer's ledgers."""
    return ledger.name_conflicts(Workspace(spark, folder).cycle.files.ledger_key_rows)


def load_dental_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Per-employee billed totals of each cycle's winning dental invoice."""
    return Workspace(spark, folder).loader("bradesco_dental")


def load_health_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Per-employee billed totals of each cycle's winning health invoice (dental rules)."""
    return Workspace(spark, folder).loader("bradesco_saude")


def load_unimed_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Per-employee billed totals of each cycle's winning cooperative invoice."""
    return Workspace(spark, folder).loader("unimed")


# --- the monthly audit and its reports ---------------------------------------


def reconcile_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly audit: matched and classified rows of every ready cycle and invoiced supplier."""
    return Workspace(spark, folder).results


def audit_custom_supplier(spark: SparkSession, folder: str, suppliers=cooperative.SUPPLIERS) -> DataFrame:
    """The monthly audit with a supplier whose own parser reads its invoices.

    Its rows, summary and errors are written and returned like those of the built-in suppliers. A file that
    the parser can't read costs that supplier one cycle and gives one error.
    """
    ws = Workspace(spark, folder, suppliers)
    storage.write_table(ws.summary, storage.job_dir(spark, "summary", ws.snapshot))
    return ws.results


def audit_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly audit straight from a folder of uploaded files; results and errors are written as tables.

    ``sources.folders`` says how files are named. How they spread over subfolders doesn't matter.
    """
    return FolderWorkspace(spark, folder).results


def cycle_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """One reason per supplier that could not be reconciled, and cycles where nothing succeeded."""
    return Workspace(spark, folder).errors


def supplier_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, totals, net difference and alerts per cycle and supplier."""
    return Workspace(spark, folder).summary


def divergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-OK row to follow up."""
    return reports.divergence_report(Workspace(spark, folder).results)


def summary_display(spark: SparkSession, folder: str) -> DataFrame:
    """The supplier summary formatted as the report shows it."""
    ws = Workspace(spark, folder)
    return reports.summary_display(ws.summary, requests.latest_request(ws.requests), ws.suppliers)


def divergence_display(spark: SparkSession, folder: str) -> DataFrame:
    """The divergence list with formatted amounts and status labels."""
    ws = Workspace(spark, folder)
    return reports.divergence_display(reports.divergence_report(ws.results), ws.suppliers)


def tolerance_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """OK counts per cycle and supplier at tolerances of 1, 5 and 10 cents."""
    return reports.tolerance_sensitivity(Workspace(spark, folder).results)


def export_results(spark: SparkSession, folder: str) -> DataFrame:
    """Export the results of each cycle whose latest request asks for it.

    Each exported cycle is reconciled with only the files its latest request
    saw and with that request's tolerance; rows land in a folder partitioned
    by period and cycle, and a re-run replaces only the partitions it writes.
    """
    return write_exports(Workspace(spark, folder), _export_dir(spark, folder))


def _export_dir(spark: SparkSession, folder: str) -> str:
    """One export for each input folder, whatever its tables hold by now."""
    return storage.job_dir(spark, "exports", hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16])


def _export_requests(ws: Workspace) -> DataFrame:
    """The latest request of each cycle that asks for an export."""
    latest = requests.latest_request(ws.requests).where(F.col("export_results"))
    return ws.stage.sub("export")(latest, "export_requests")


def export_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Export the results, and list what the export holds: per cycle its request, rows and time of writing.

    The list is kept beside the export. An export writes the partitions of all
    its cycles anew, so it renews all entries and leaves out cycles without rows.
    """
    ws = Workspace(spark, folder)
    out = _export_dir(spark, folder)
    rows = write_exports(ws, out).groupBy("period", "run_id").agg(F.count("*").alias("row_count"))
    entries = rows.join(_export_requests(ws).select("run_id", "request_id"), "run_id").select(
        "period", "run_id", "request_id", "row_count", F.current_timestamp().alias("written_at")
    )
    return _written(entries, f"{out}-manifest")


def write_exports(ws: Workspace, out: str) -> DataFrame:
    stage = ws.stage.sub("export")
    wanted = _export_requests(ws)
    audit = RequestAudit(wanted, ws.routed, ws.grids, stage, ws.suppliers, one_per_cycle=True)
    rows = reports.export_rows(audit.request_results.drop("request_id"), wanted, ws.suppliers)
    storage.overwrite_partitions(rows, out, ["period", "run_id"])
    written = ws.spark.read.schema(rows.schema).parquet(out) if storage.exists(ws.spark, out) else rows.limit(0)
    # Partitions of cycles that have no rows any more stay on disk but are no part of the export.
    # A supplier without an error has rows, so which cycles have any needs no second match.
    parts = stage(reports.export_parts(audit.pairs.where(F.col("code").isNull()), wanted), "export_parts")
    return written.join(parts, ["period", "run_id"], "left_semi").select(*rows.columns)


def request_results(spark: SparkSession, folder: str) -> DataFrame:
    """The matched employee rows behind every processed request, from the table that processing writes."""
    ws = Workspace(spark, folder)
    processor = _processor(ws)
    processor.run()
    return processor.results().join(ws.requests.select("request_id"), "request_id", "left_semi").select(
        "request_id", *RESULT_COLUMNS
    )


def process_audit_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Run every distinct request against the files its cycle had when it was made."""
    return _processor(Workspace(spark, folder)).run()


def _processor(ws: Workspace) -> RequestProcessor:
    out = storage.job_dir(ws.spark, "requests", ws.intake_snapshot)
    return RequestProcessor(
        ws.spark, ws.requests, ws.routed, ws.grids, out, batches=1, suppliers=ws.suppliers, files=ws.all_files
    )


def resume_request_processing(spark: SparkSession, folder: str, out: str | None = None, batches: int = 4) -> DataFrame:
    """Process the request feed in batches that survive a stop and restart.

    Finished requests are recorded; a restarted run takes only the others, so the
    outputs equal one uninterrupted run, also when the feed has grown meanwhile.
    """
    ws = Workspace(spark, folder)
    if out is None:
        out = storage.job_dir(spark, "requests-batched", ws.intake_snapshot)
    return RequestProcessor(
        spark, ws.requests, ws.routed, ws.grids, out, batches=batches, suppliers=ws.suppliers, files=ws.all_files
    ).run()


# --- after the audit ----------------------------------------------------------


def payroll_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """What payroll must deduct or refund per employee and cycle, written as a table."""
    ws = Workspace(spark, folder)
    return _written(followups.payroll_corrections(ws.results), storage.job_dir(spark, "corrections", ws.snapshot))


def invoice_payment_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each reconciled invoice's full amount is what payroll expects to pay."""
    ws = Workspace(spark, folder)
    return followups.invoice_payment_check(ws.results, ws.cycle.files.invoice_rows, ws.cycle.files.ledger_rows)


def unaudited_benefits(spark: SparkSession, folder: str) -> DataFrame:
    """Benefits that payroll deducts although no registered supplier covers them."""
    ws = Workspace(spark, folder)
    files = ws.cycle.files
    blocks = ws.stage(followups.unaudited_blocks(files.headers, ws.suppliers), "unaudited_blocks")
    return followups.unaudited_benefits(blocks, files.ledger_key_rows)


def ordered_cycle_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every cycle's full report in reading order, written as one folder for each cycle."""
    ws = Workspace(spark, folder)
    report = followups.ordered_cycle_report(ws.cycle.matched, ws.suppliers)
    path = storage.job_dir(spark, "cycle_reports", ws.snapshot)
    # The rows of a cycle lie in one task already; its file keeps their order.
    report.sortWithinPartitions("run_id", "line_no").write.mode("overwrite").partitionBy("run_id").parquet(path)
    return spark.read.schema(report.schema).parquet(path).select(*report.columns)


def rerun_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What running a cycle again changed: divergences that appeared or were resolved since the previous request."""
    return followups.rerun_changes(Workspace(spark, folder).requests, request_results(spark, folder))


def invoice_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """What a supplier changed when it sent an invoice again: employees added, removed or billed differently."""
    ws = Workspace(spark, folder)
    return followups.invoice_revisions(ws.routed, ws.all_files.invoice_status, ws.all_files.totals_by_file)


def unassigned_lives(spark: SparkSession, folder: str) -> DataFrame:
    """Billed lives dropped for lack of an employee number, and whose they are by their family's certificate."""
    files = Workspace(spark, folder).cycle.files
    return remedies.unassigned_lives(files.headers, files.invoice_rows)


def amounts_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts in winning invoices and ledgers that are too large to be money, which no result counts."""
    files = Workspace(spark, folder).cycle.files
    return remedies.amounts_out_of_range(files.invoice_rows, files.ledger_key_rows, files.ledger_blocks)


def fixable_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices that only accents, capitals or spaces in names and headings keep out of the audit.

    The audit runs a second time with all of these folded, and the results it gains are the answer. Only invoices
    without results can gain any, so it takes these and the ledgers of their cycles.
    """
    ws = Workspace(spark, folder)
    stage = ws.stage.sub("folded")
    sheets = sorted({s.sheet for s in with_known_layout(ws.suppliers)} | {LEDGER_SHEET})
    routed = routing.route_files(ws.intake.withColumn("file_name", fold(F.col("file_name"))), ws.suppliers)
    files = remedies.files_without_results(routing.latest_file_per_slot(routed), ws.results)
    routed = stage(routed.join(files, "file_id", "left_semi"), "unsettled")
    named = stage(remedies.folded_sheets(ws.grids.rows.join(routed.select("file_id"), "file_id", "left_semi"), sheets), "sheets")
    grids = replace(ws.grids, rows=stage(remedies.folded_grid(ws.grids.rows, named), "rows"))
    return remedies.fixable_failures(CycleAudit(routed, grids, stage, ws.suppliers).results, ws.results, ws.errors)


# --- across cycles ------------------------------------------------------------


def monthly_supplier_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Billed and expected totals and outcome counts per supplier and month."""
    return trends.monthly_supplier_totals(Workspace(spark, folder).results)


def employer_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each employer's billed total per supplier against the previous month."""
    return trends.employer_month_over_month(Workspace(spark, folder).summary)


def employee_billing_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Employees whose billed deduction changed from the previous month."""
    return trends.employee_billing_changes(Workspace(spark, folder).all_loaders)


def recurring_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Employees divergent two or more consecutive months for a supplier."""
    return trends.recurring_divergences(Workspace(spark, folder).results)


def employees_missing_from_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Employees billed but absent from payroll's ledger, with months and amounts."""
    return trends.employees_missing_from_ledger(Workspace(spark, folder).results)


def ledger_only_enrollments(spark: SparkSession, folder: str) -> DataFrame:
    """Employees payroll deducts although the supplier did not bill them."""
    return trends.ledger_only_enrollments(Workspace(spark, folder).results)


def top_divergent_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten cycle and supplier pairs with the largest absolute net difference."""
    return reports.top_divergent_cycles(Workspace(spark, folder).summary)


def largest_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier, the rows with the twenty largest absolute differences (ties kept)."""
    return reports.largest_divergences(reports.divergence_report(Workspace(spark, folder).results))


def employer_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per employer: cycles reconciled, failed suppliers, divergence rate, net total."""
    ws = Workspace(spark, folder)
    return trends.employer_scorecard(ws.results, ws.errors)


def supplier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier: cycles reconciled or failed and counts of each divergence kind."""
    ws = Workspace(spark, folder)
    return trends.supplier_scorecard(ws.results, ws.errors)


def cycle_status_board(spark: SparkSession, folder: str) -> DataFrame:
    """One status line per cycle for the operations board."""
    ws = Workspace(spark, folder)
    routed = ws.routed
    files = routed.groupBy("run_id").agg(F.count(F.lit(1)).alias("files"))
    ready = routing.cycle_readiness(routed).select("run_id", "ready")
    res = ws.results.groupBy("run_id").agg(
        F.count_distinct("supplier_id").cast("int").alias("suppliers_ok"),
        F.count_if(F.col("status") != "OK").alias("divergent_rows"),
    )
    err = (
        ws.errors.where(F.col("supplier_id").isNotNull())
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).cast("int").alias("suppliers_failed"))
    )
    reqs = ws.requests.groupBy("run_id").agg(
        F.count_distinct("request_id").alias("requests"), F.max("requested_at").alias("last_requested_at")
    )
    stale = requests.stale_results(ws.requests, routed).select("run_id", F.lit(True).alias("stale"))
    ids = routed.select("run_id").unionByName(ws.requests.select("run_id")).distinct()
    return (
        ids.join(files, "run_id", "left")
        .join(ready, "run_id", "left")
        .join(res, "run_id", "left")
        .join(err, "run_id", "left")
        .join(reqs, "run_id", "left")
        .join(stale, "run_id", "left")
        .select(
            "run_id",
            F.coalesce("files", F.lit(0)).alias("files"),
            F.coalesce("ready", F.lit(False)).alias("ready"),
            F.coalesce("suppliers_ok", F.lit(0)).cast("int").alias("suppliers_ok"),
            F.coalesce("suppliers_failed", F.lit(0)).cast("int").alias("suppliers_failed"),
            F.coalesce("divergent_rows", F.lit(0)).alias("divergent_rows"),
            F.coalesce("requests", F.lit(0)).alias("requests"),
            "last_requested_at",
            F.coalesce("stale", F.lit(False)).alias("stale"),
        )
    )


def new_and_departed_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Employees who entered or left payroll's ledger against the previous month."""
    keys = Workspace(spark, folder).cycle.files.ledger_key_rows.select("run_id", "employee_id")
    return trends.new_and_departed_employees(keys)


def ledger_blocks_without_invoice(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers payroll expects deductions for although no invoice was uploaded."""
    ws = Workspace(spark, folder)
    return trends.ledger_blocks_without_invoice(ws.cycle.files.ledger_rows, ws.routed)


def covered_lives_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many employees carry one, two or more covered lives, per supplier."""
    return trends.covered_lives_distribution(Workspace(spark, folder).all_loaders)


def cost_share_by_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """How the billed amount splits between employee deduction and employer cost."""
    return trends.cost_share_by_supplier(Workspace(spark, folder).all_loaders)


def approx_distinct_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct billed employees per supplier and month."""
    return trends.approx_distinct_employees(Workspace(spark, folder).all_loaders)


def approx_deduction_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-employee billed deduction."""
    return trends.approx_deduction_quantiles(Workspace(spark, folder).all_loaders)


def spot_check_sample(spark: SparkSession, folder: str, seed: int = 17) -> DataFrame:
    """A seeded one-percent sample of OK rows for manual checks."""
    return reports.spot_check_sample(Workspace(spark, folder).results, 0.01, seed)


def custom_supplier_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """A plug-in supplier layout read through the same four required columns.

    The example plug-in reads the cooperative's invoice sheet by its own rule
    (every numeric line counts, whatever its deduction), showing that a new
    layout needs only a DataFrame transform, not changes to the pipeline.
    """
    ws = Workspace(spark, folder)
    f = ws.cycle.files
    unimed = f.invoice_layouts.where(F.col("slot") == "unimed").join(
        ws.cycle.winners.select("file_id"), "file_id", "left_semi"
    )
    rows = ws.grids.rows.join(
        unimed.select("file_id", F.col("expected_sheet").alias("sheet"), "first_data_row", "key_col", "deduction_col", "cost_col"),
        ["file_id", "sheet"],
    ).where(F.col("row_no") >= F.col("first_data_row"))
    return loaders.load_custom_invoices(rows, every_numeric_line)


def every_numeric_line(rows: DataFrame) -> DataFrame:
    """Example plug-in: any row with a numeric non-zero key is a line; amounts default to 0."""
    from ..functions.cells import cell_at, is_numeric_nonzero, numeric_or_zero, to_key
    from ..schemas import MONEY

    key = cell_at(F.col("cells"), F.col("key_col"))
    return (
        rows.where(is_numeric_nonzero(key))
        .groupBy("run_id", to_key(key).alias("employee_id"))
        .agg(
            F.sum(numeric_or_zero(cell_at(F.col("cells"), F.col("deduction_col")))).cast(MONEY).alias("billed_deduction"),
            F.sum(numeric_or_zero(cell_at(F.col("cells"), F.col("cost_col")))).cast(MONEY).alias("billed_cost"),
            F.count(F.lit(1)).alias("covered_lives"),
        )
    )
