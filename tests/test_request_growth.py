"""Work on requests grows with the files they saw, not with their number."""

from types import SimpleNamespace

from benefit_audit.operators.followups import rerun_changes
from benefit_audit.plans.audit import ScopedAudit


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString().splitlines()


def test_requests_that_saw_the_same_files_share_one_match(spark):
    money = "decimal(18,4)"
    pairs = spark.sql(
        "select id as request_id, cast(id as decimal(18,4)) as tolerance, 'unimed' as supplier_id, 1L as invoice_file_id,"
        " 2L as ledger_file_id, cast(null as string) as code from range(3)"
    )
    ledger = spark.sql(
        f"select 2L as file_id, 'unimed' as supplier_id, 5 as row_no, 7L as employee_id, 'A' as employee_name,"
        f" cast(10 as {money}) as expected_deduction, cast(0 as {money}) as expected_invoice, cast(0 as {money}) as expected_cost"
    )
    totals = spark.sql(
        f"select 1L as file_id, 7L as employee_id, cast(11 as {money}) as billed_deduction, cast(0 as {money}) as billed_cost,"
        " 1L as covered_lives"
    )
    audit = ScopedAudit(SimpleNamespace(stage=None, ledger_rows=ledger, totals_by_file=totals), None, ["request_id", "tolerance"], "tolerance")
    audit.__dict__["pairs"] = pairs
    found = {r.request_id: r.status == "OK" for r in audit.matched.collect()}
    assert found == {0: False, 1: True, 2: True}
    analyzed = audit.matched._jdf.queryExecution().analyzed().toString().splitlines()
    outer = [line for line in analyzed if "Join FullOuter" in line]
    assert len(outer) == 1 and "request_id" not in outer[0]


def test_rerun_changes_read_divergent_rows_once(spark):
    requests = spark.createDataFrame([(1, "c", 1), (2, "c", 2), (3, "c", 3)], "request_id long, run_id string, requested_at int")
    rows = [(1, "u", 7, "X"), (1, "u", 8, "X"), (1, "u", 8, "X"), (2, "u", 8, "X"), (2, "u", 9, "X"), (3, "u", 8, "OK")]
    results = spark.createDataFrame(rows, "request_id long, supplier_id string, employee_id long, status string")
    changes = rerun_changes(requests, results)
    found = {(r.request_id, r.employee_id, r.change) for r in changes.collect()}
    assert found == {(2, 7, "resolved"), (2, 9, "appeared"), (3, 8, "resolved"), (3, 9, "resolved")}
    assert sum("Filter" in line and "status" in line for line in plan_of(changes)) == 1
