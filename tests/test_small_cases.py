"""Hand-derived cases: one dental invoice, one cooperative invoice and one ledger.

Every row and name here is made up for the test.
"""

import copy
from decimal import Decimal

import pytest

from benefit_audit.operators import reports

from . import sheets

RUN = "org0000001_032026"

DENTAL = {
    1: ["Fatura mensal"],
    3: ["Certif.", " MATRICULA Titular ", "X", "DESCONTO COLABORADOR", "Custo"],
    4: [None, 999, 1, 1, 77],
    5: ["0000019/00", 101, 5, 10, 77],
    6: ["0000019/01", 101, 5, 10.05, 77],
    7: ["0000019/02", 101, 5, 0, 77],
    8: [None, 102, None, "30.5", None],
    9: [None, 103.9, 2, 15, None],
    10: [None, "104", 2, 15, None],
    11: [None, 0, 2, 15, None],
    12: [None, 105, 1, 40, None],
    13: [None, 106, 1, 0.03, None],
    14: [None, 109, 3, 12, None],
    15: [None, "TOTAL", 27, 153.58, None],
}
UNIMED = {
    1: ["Matricula Titular", "DESCONTO COLABORADOR", "CUSTO ATLANTICO"],
    2: [101, 100, 200],
    3: [101, 0, 50],
    4: [102, "80", 10],
    5: [103, 60, "n/a"],
}
LEDGER = {
    1: ["Benefícios"],
    2: ["Mat", "Nome", "Bradesco Dental", None, None, "Unimed", None, None],
    3: [None, None, "Fatura", "Desconto", "Custo", "Fatura", "Desconto", "Custo"],
    4: [101, "A", 30, 20, 10, 350, 100, 250],
    5: [102, "B", 30.44, 30.44, 0, 90, 80, 10],
    6: [103, "C", 0, "-", 0, 60, 60, 0],
    7: [107, "D", 25, 25, 0],
    8: [108, "E"],
    9: [109, "F", 15, 12, 3],
    10: [109, "F", 15, 12, 3],
    11: ["Total"],
}


def build(dental=DENTAL, unimed=UNIMED, ledger=LEDGER, dental_sheet="bradesco", extra_files=(), extra_rows=()):
    files = [
        sheets.upload(1, RUN, "fatura_bradesco_dental.xlsx", 1),
        sheets.upload(2, RUN, "fatura_unimed.xlsx", 2),
        sheets.upload(3, RUN, "descontos_proventos_beneficios_032026.xlsx", 3),
        *extra_files,
    ]
    rows = []
    if dental is not None:
        rows += sheets.grid(1, RUN, dental_sheet, dental)
    if unimed is not None:
        rows += sheets.grid(2, RUN, "unimed", unimed)
    rows += sheets.grid(3, RUN, "total", ledger)
    rows += list(extra_rows)
    return files, rows


def D(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.00000001"))


# supplier, id, name, lives, billed cost, expected, billed, difference, status
EXPECTED = [
    ("bradesco_dental", 101, "A", 2, 10, 20, 20.05, 0.05, "OK"),
    ("bradesco_dental", 102, "B", 1, 0, 30.44, 30.5, 0.06, "VALUE_MISMATCH"),
    ("bradesco_dental", 103, "C", 1, 2, 0, 15, 15, "INVOICE_ONLY"),
    ("bradesco_dental", 105, None, 1, 1, 0, 40, 40, "INVOICE_ONLY"),
    ("bradesco_dental", 106, None, 1, 1, 0, 0.03, 0.03, "OK"),
    ("bradesco_dental", 107, "D", None, None, 25, 0, -25, "LEDGER_ONLY"),
    ("bradesco_dental", 108, "E", None, None, 0, 0, 0, "OK"),
    ("bradesco_dental", 109, "F", 1, 3, 12, 12, 0, "OK"),
    ("bradesco_dental", 109, "F", 1, 3, 12, 12, 0, "OK"),
    ("unimed", 101, "A", 2, 250, 100, 100, 0, "OK"),
    ("unimed", 102, "B", None, None, 80, 0, -80, "LEDGER_ONLY"),
    ("unimed", 103, "C", 1, 0, 60, 60, 0, "OK"),
    ("unimed", 107, "D", None, None, 0, 0, 0, "OK"),
    ("unimed", 108, "E", None, None, 0, 0, 0, "OK"),
    ("unimed", 109, "F", None, None, 0, 0, 0, "OK"),
    ("unimed", 109, "F", None, None, 0, 0, 0, "OK"),
]


def picked(results):
    return sorted(
        (
            r.supplier_id,
            r.employee_id,
            r.employee_name,
            r.covered_lives,
            r.billed_cost,
            r.expected_deduction,
            r.billed_deduction,
            r.difference,
            r.status,
        )
        for r in results
    )


def test_expected_results_and_summary(spark):
    results, errors, cycle = sheets.audit(spark, *build())
    assert errors == []
    want = sorted((s, i, n, l, D(c), D(e), D(b), D(d), st) for s, i, n, l, c, e, b, d, st in EXPECTED)
    assert picked(results) == want
    summary = {
        r.supplier_id: (r.employees, r.ok_count, r.divergent_count, r.billed_total, r.expected_total, r.net_difference)
        for r in reports.supplier_summary(cycle.results).collect()
    }
    assert summary["bradesco_dental"] == (5, 5, 4, D(129.58), D(99.44), D(30.14))
    assert summary["unimed"] == (3, 6, 1, D(160), D(240), D(-80))


def test_health_invoice_reads_like_dental(spark):
    files, rows = build(unimed=None)
    files = [f for f in files if f[0] != 2]
    files[0] = sheets.upload(1, RUN, "fatura_bradesco_saude.xlsx", 1)
    ledger = copy.deepcopy(LEDGER)
    ledger[2][2] = "Bradesco Saúde"
    rows = [r for r in rows if r[0] != 3] + sheets.grid(3, RUN, "total", ledger)
    results, errors, _ = sheets.audit(spark, files, rows)
    assert errors == []
    dental = [e for e in EXPECTED if e[0] == "bradesco_dental"]
    want = sorted(("bradesco_saude", i, n, l, D(c), D(e), D(b), D(d), st) for _, i, n, l, c, e, b, d, st in dental)
    assert picked(results) == want


def _codes(errors):
    return sorted(((e.supplier_id, e.stage, e.code) for e in errors), key=lambda t: tuple(str(v) for v in t))


def test_unreadable_cooperative_file_leaves_dental_unchanged(spark):
    # Made-up bytes that are not a workbook.
    files, rows = build(unimed=None)
    files[1] = sheets.upload(2, RUN, "fatura_unimed.xlsx", 2, content=b"\x00\x01 not a workbook")
    results, errors, _ = sheets.audit(spark, files, rows)
    assert _codes(errors) == [("unimed", "invoice", "UNREADABLE_WORKBOOK")]
    assert {r.supplier_id for r in results} == {"bradesco_dental"}
    assert len(results) == 9


@pytest.mark.parametrize(
    "change, expected",
    [
        ("sheet_renamed", ("bradesco_dental", "invoice", "SHEET_NOT_FOUND")),
        ("accented_header", ("bradesco_dental", "invoice", "HEADER_NOT_FOUND")),
        ("comma_decimal", ("bradesco_dental", "invoice", "BAD_NUMBER")),
        ("no_deduction_column", ("bradesco_dental", "invoice", "EMPTY_INVOICE")),
        ("cooperative_cost_renamed", ("unimed", "invoice", "COLUMNS_MISSING")),
        ("ledger_cost_missing", ("unimed", "ledger", "SUBCOLUMNS_NOT_FOUND")),
    ],
)
def test_one_failing_supplier(spark, change, expected):
    dental, unimed, ledger = copy.deepcopy(DENTAL), copy.deepcopy(UNIMED), copy.deepcopy(LEDGER)
    sheet = "bradesco"
    if change == "sheet_renamed":
        sheet = "Bradesco"
    elif change == "accented_header":
        dental[3][1] = "Matrícula Titular"
    elif change == "comma_decimal":
        dental[8][3] = "30,5"
    elif change == "no_deduction_column":
        dental[3][3] = None
    elif change == "cooperative_cost_renamed":
        unimed[1][2] = "Custo"
    elif change == "ledger_cost_missing":
        ledger[3][7] = None
    results, errors, _ = sheets.audit(spark, *build(dental, unimed, ledger, sheet))
    assert _codes(errors) == [expected]
    assert {r.supplier_id for r in results} == {"bradesco_dental", "unimed"} - {expected[0]}


def test_missing_cost_columns_give_zero_cost(spark):
    dental = copy.deepcopy(DENTAL)
    dental[3][2] = None
    dental[3][4] = None
    results, errors, _ = sheets.audit(spark, *build(dental))
    assert errors == []
    assert all(r.billed_cost in (None, D(0)) for r in results if r.supplier_id == "bradesco_dental")


def test_block_without_deduction_borrows_neighbour_columns(spark):
    ledger = copy.deepcopy(LEDGER)
    ledger[3][3] = None
    results, errors, _ = sheets.audit(spark, *build(ledger=ledger))
    assert errors == []
    dental = {r.employee_id: r for r in results if r.supplier_id == "bradesco_dental" and r.expected_invoice is not None}
    # Invoice from C, deduction from G and cost from H (the next block's columns).
    assert dental[101].expected_invoice == D(30)
    assert dental[101].expected_deduction == D(100)
    assert dental[101].expected_cost == D(250)


def test_ledger_without_rows_fails_every_supplier(spark):
    ledger = {k: v for k, v in LEDGER.items() if k not in range(4, 11)}
    results, errors, _ = sheets.audit(spark, *build(ledger=ledger))
    assert results == []
    assert _codes(errors) == [
        (None, "cycle", "NO_SUPPLIER_SUCCEEDED"),
        ("bradesco_dental", "ledger", "EMPTY_LEDGER"),
        ("unimed", "ledger", "EMPTY_LEDGER"),
    ]


def test_tolerance_applies_after_rounding(spark):
    dental = {3: ["Matricula Titular", "DESCONTO COLABORADOR"], 5: [101, 10.05004], 6: [102, 10.0501]}
    ledger = {
        2: ["Mat", "Nome", "Bradesco Dental"],
        3: [None, None, "Fatura", "Desconto", "Custo"],
        4: [101, "A", 10, 10, 0],
        5: [102, "B", 10, 10, 0],
    }
    results, errors, _ = sheets.audit(spark, *build(dental, None, ledger))
    by_id = {r.employee_id: r.status for r in results if r.supplier_id == "bradesco_dental"}
    assert by_id == {101: "OK", 102: "VALUE_MISMATCH"}


def test_no_cooperative_invoice_means_no_rows_and_no_error(spark):
    files, rows = build(unimed=None)
    files = [f for f in files if f[0] != 2]
    results, errors, _ = sheets.audit(spark, files, rows)
    assert errors == []
    assert {r.supplier_id for r in results} == {"bradesco_dental"}


def test_later_upload_replaces_earlier_one(spark):
    files, rows = build()
    newer = sheets.upload(9, RUN, "Fatura Bradesco Dental (1).xlsx", 30)
    dental = {3: ["Matricula Titular", "DESCONTO COLABORADOR"], 5: [101, 20]}
    results, errors, _ = sheets.audit(spark, files + [newer], rows + sheets.grid(9, RUN, "bradesco", dental))
    dental_rows = [r for r in results if r.supplier_id == "bradesco_dental"]
    assert {r.employee_id: r.billed_deduction for r in dental_rows if r.covered_lives} == {101: D(20)}
