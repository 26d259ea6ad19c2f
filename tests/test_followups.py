"""Corrections, payment checks, unaudited benefits, reading order and repeated runs on hand-made cycles."""

import datetime as dt
from decimal import Decimal as D

from benefit_audit.operators import followups

from .sheets import audit, grid, upload

RUN = "acme_032026"
MATCHED = (
    "run_id string, supplier_id string, employee_id long, employee_name string, expected_deduction decimal(24,8),"
    " expected_invoice decimal(24,8), expected_cost decimal(24,8), billed_deduction decimal(24,8), billed_cost decimal(24,8),"
    " covered_lives long, difference decimal(24,8), status string, ledger_row int"
)


def matched(spark, *rows):
    """Rows of (supplier, employee, expected, billed, status, ledger row)."""
    return spark.createDataFrame(
        [(RUN, s, e, None, D(x), None, None, D(b), None, None, D(b) - D(x), status, at) for s, e, x, b, status, at in rows], MATCHED
    )


def test_corrections_count_a_repeated_bill_once(spark):
    rows = matched(
        spark,
        ("unimed", 1, "10", "30", "VALUE_MISMATCH", 4),
        ("unimed", 1, "15", "30", "VALUE_MISMATCH", 5),
        ("bradesco_dental", 1, "8", "3", "VALUE_MISMATCH", 4),
        ("unimed", 2, "10", "10.05", "OK", 6),
        ("unimed", 3, "10", "9.9499", "VALUE_MISMATCH", 7),
    )
    got = {r.employee_id: (r.suppliers, r.correction) for r in followups.payroll_corrections(rows).collect()}
    assert got == {1: (["bradesco_dental", "unimed"], D(0)), 3: (["unimed"], D("-0.0501"))}


def test_report_reads_by_supplier_employee_and_ledger_row(spark):
    rows = matched(
        spark,
        ("unimed", 1, "1", "1", "OK", 3),
        ("bradesco_saude", 9, "1", "1", "OK", 9),
        ("bradesco_saude", 10, "2", "1", "VALUE_MISMATCH", 8),
        ("bradesco_saude", 9, "3", "1", "VALUE_MISMATCH", 5),
        ("bradesco_dental", 50, "0", "1", "INVOICE_ONLY", None),
    )
    got = followups.ordered_cycle_report(rows.repartition(3)).orderBy("line_no").collect()
    assert [(r.line_no, r.supplier_name, r.employee_id, r.expected_deduction) for r in got] == [
        (1, "Bradesco Dental", 50, 0), (2, "Bradesco Saude", 9, 3), (3, "Bradesco Saude", 9, 1), (4, "Bradesco Saude", 10, 2), (5, "Unimed", 1, 1)
    ]


def test_changes_between_a_cycles_requests(spark):
    at = dt.datetime(2026, 4, 1)
    asked = spark.createDataFrame([(5, RUN, at), (7, RUN, at), (6, RUN, at + dt.timedelta(1)), (8, "other_032026", at)], "request_id long, run_id string, requested_at timestamp")
    results = spark.createDataFrame(
        [
            (5, "unimed", 1, "LEDGER_ONLY"), (5, "unimed", 2, "OK"), (5, "unimed", 3, "INVOICE_ONLY"), (5, "bradesco_dental", 4, "INVOICE_ONLY"),
            (7, "unimed", 1, "VALUE_MISMATCH"), (7, "unimed", 2, "OK"), (7, "unimed", 2, "LEDGER_ONLY"),
            (6, "unimed", 1, "OK"), (6, "unimed", 2, "LEDGER_ONLY"), (8, "unimed", 1, "LEDGER_ONLY"),
        ],
        "request_id long, supplier_id string, employee_id long, status string",
    )
    got = {tuple(r) for r in followups.rerun_changes(asked, results).collect()}
    assert got == {(7, 5, RUN, "unimed", 2, "appeared"), (7, 5, RUN, "unimed", 3, "resolved"), (6, 7, RUN, "unimed", 1, "resolved")}


def test_whole_invoice_and_benefits_without_a_supplier(spark):
    invoice = {1: ["Matricula Titular", "Desconto Colaborador", "Custo"], 2: [], 3: [1, 10, 5], 4: [1, 0, 7], 5: [2, " 2.5 ", None], 6: [3, None, "n/a"], 7: ["Total", 99, 99]}
    ledger = {
        1: ["Mat", "Nome", "Bradesco Dental", None, None, " Seguro de Vida ", None, "Vale"],
        2: [None, None, "Fatura", "Desconto", "Custo", "Fatura", "Desconto", "Desconto"],
        3: [1, "Ana", 20, 10, 10, 4, 3, 100],
        4: [1, "Ana", 4.5, 0, 4.5, 4, "3", 100],
        5: ["Total", None, 1000, 0, 0, 1000, 1000, 1000],
    }
    files = [upload(1, RUN, "bradesco dental.xlsx"), upload(2, RUN, "descontos e proventos.xlsx")]
    results, errors, cycle = audit(spark, files, grid(1, RUN, "bradesco", invoice) + grid(2, RUN, "total", ledger))
    assert results and not errors
    paid = followups.invoice_payment_check(cycle.results, cycle.files.invoice_rows, cycle.files.ledger_rows).collect()
    assert [tuple(r) for r in paid] == [(RUN, "bradesco_dental", D("24.5"), D("24.5"), D(0), True)]
    blocks = followups.unaudited_blocks(cycle.files.headers)
    found = followups.unaudited_benefits(blocks, cycle.files.ledger_key_rows).collect()
    assert [tuple(r) for r in found] == [("seguro de vida", 1, 1, D(3))]
