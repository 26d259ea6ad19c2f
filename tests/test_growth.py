"""What the audit's steps hold and move follows what they need, not the whole grid."""

from decimal import Decimal
from types import SimpleNamespace

from benefit_audit.operators import layout, lines, remedies, reports
from benefit_audit.plans.audit import ScopedAudit
from benefit_audit.plans.jobs import Workspace
from benefit_audit.schemas import CELLS

from . import sheets
from .test_small_cases import build

MONEY = "cast(10 as decimal(24,8))"


def test_only_rows_that_may_be_headers_meet_their_file(spark):
    grid = spark.createDataFrame(build()[1], sheets.SHEET_ROWS)
    found = layout.heading_rows(grid).groupBy("file_id").count().collect()
    assert len(found) == 3 and max(r["count"] for r in found) <= 2


def test_cycles_with_files_of_their_own_are_matched_by_one_last_join(spark):
    pairs = spark.sql("select 'c' as run_id, 'unimed' as supplier_id, 1L as invoice_file_id, 2L as ledger_file_id, cast(null as string) as code")
    ledger = spark.sql(
        f"select 2L as file_id, 'unimed' as supplier_id, 5 as row_no, 7L as employee_id, 'A' as employee_name,"
        f" {MONEY} as expected_deduction, {MONEY} as expected_invoice, {MONEY} as expected_cost"
    )
    totals = spark.sql(f"select 1L as file_id, id as employee_id, {MONEY} as billed_deduction, {MONEY} as billed_cost, 1L as covered_lives from range(7, 9)")
    audit = ScopedAudit(SimpleNamespace(stage=None, ledger_rows=ledger, totals_by_file=totals), None, ["run_id"], own_files=True)
    audit.__dict__["pairs"] = pairs
    assert {(r.run_id, r.employee_id, r.status) for r in audit.results.collect()} == {("c", 7, "OK"), ("c", 8, "INVOICE_ONLY")}
    plan = audit.results._jdf.queryExecution().analyzed().toString().splitlines()
    assert "FullOuter" in next(line for line in plan if "Join" in line)


def test_layouts_are_looked_up_without_the_headers_cells(spark):
    files, rows = build()
    *_, cycle = sheets.audit(spark, files, rows)
    assert "header_cells" not in cycle.files.invoice_rows._jdf.queryExecution().optimizedPlan().toString()


def test_the_folded_audit_takes_invoices_without_results_and_their_ledgers(spark):
    winners = [("a", "unimed", 1), ("a", "ledger", 2), ("b", "unimed", 3), ("b", "bradesco_dental", 4), ("b", "ledger", 5)]
    results = spark.createDataFrame([("a", "unimed"), ("b", "unimed"), ("b", "unimed")], "run_id string, supplier_id string")
    files = remedies.files_without_results(spark.createDataFrame(winners, "run_id string, slot string, file_id long"), results)
    assert sorted(r.file_id for r in files.collect()) == [4, 5]


def test_exported_partitions_follow_from_the_suppliers_that_succeeded(spark):
    requests = spark.sql("select concat('c', id) as run_id, date'2026-03-01' as report_date_used from range(2)")
    succeeded = spark.createDataFrame([("c1",), ("c1",), ("c2",)], "run_id string")
    assert [tuple(r) for r in reports.export_parts(succeeded, requests).collect()] == [("032026", "c1")]


def test_repeated_lines_are_grouped_by_digest(spark):
    amount = lambda n: ("number", None, n)
    cells = [[amount(7.0), amount(-0.0)], [amount(7.0), amount(0.0), ("empty", None, None)], [amount(7.0), ("text", "0.0", None)]]
    rows = [(1, "c", "unimed", n, None, 7, Decimal(3), c) for n, c in enumerate(cells)]
    kinds = "file_id long, run_id string, supplier_id string, row_no int, reason string, employee_id long, deduction decimal(24,8)"
    flags = spark.sql("select 1L as file_id, false as bad_number")
    found = lines.repeated_lines(spark.createDataFrame(rows, f"{kinds}, cells {CELLS.simpleString()}"), flags)
    assert [tuple(r) for r in found.collect()] == [(1, "c", "unimed", 7, 2, 0, Decimal(3))]
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not any("cells" in line for line in plan if "Aggregate" in line)


def test_a_loader_reads_its_own_supplier_alone(spark, tmp_path):
    files, rows = build()
    spark.createDataFrame(files, sheets.INTAKE).write.parquet(f"{tmp_path}/intake_files.parquet")
    spark.createDataFrame(rows, sheets.SHEET_ROWS).write.parquet(f"{tmp_path}/sheet_rows.parquet")
    ws = Workspace(spark, str(tmp_path))
    assert ws.loader("unimed").count()
    assert "headers" not in ws.cycle.files.__dict__
    assert {r.slot for r in spark.read.parquet(f"{ws.stage.root}/loader_unimed/headers").collect()} == {"unimed"}
