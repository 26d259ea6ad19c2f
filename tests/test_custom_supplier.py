"""Suppliers with parsers of their own: they take part in the audit, and their failures stay their own."""

import dataclasses
import os
from collections import Counter

import pytest

from benefit_audit.operators import cooperative, reports
from benefit_audit.plans import jobs

from . import brute_force, inputs, sheets
from .conftest import data_dir
from .test_small_cases import DENTAL, LEDGER, RUN, UNIMED, build

def registry(parser):
    return (*cooperative.SUPPLIERS[:2], dataclasses.replace(cooperative.COOPERATIVE, parser=parser))


def test_text_counts_as_a_number_for_the_plugged_supplier_alone(spark):
    plain, _, _ = sheets.audit(spark, *build())
    results, errors, cycle = sheets.audit(spark, *build(), suppliers=cooperative.SUPPLIERS)
    of = lambda rows, supplier: sorted(tuple(r) for r in rows if r.supplier_id == supplier)
    assert not errors and of(results, "bradesco_dental") == of(plain, "bradesco_dental")
    got = {r.employee_id: r for r in results if r.supplier_id == "custom_coop"}
    before = {r.employee_id: r for r in plain if r.supplier_id == "unimed"}
    assert got.keys() == before.keys()
    # Employee 102's deduction is the text "80".
    assert (before[102].status, got[102].status) == ("LEDGER_ONLY", "OK")
    assert (got[102].billed_deduction, got[102].billed_cost, got[102].covered_lives) == (80, 10, 1)
    assert all(got[e][2:] == before[e][2:] for e in got if e != 102)
    summary = {r.supplier_id for r in reports.supplier_summary(cycle.results).collect()}
    assert summary == {"bradesco_dental", "custom_coop"}


def raises(found):
    raise KeyError("no such sheet")


FAILURES = {
    "exception": raises,
    "column missing": lambda found: [{k: v for k, v in row.items() if k != "billed_cost"} for row in found],
    "column added": lambda found: [row | {"note": "x"} for row in found],
    "employee twice": lambda found: [*found, found[0]],
    "no number": lambda found: [row | {"billed_deduction": "much"} for row in found],
    "no amount": lambda found: [row | {"billed_cost": None} for row in found],
    "part of an employee": lambda found: [row | {"employee_id": 1.5} for row in found],
    "no output": lambda found: None,
}


def test_a_failing_parser_costs_one_supplier_one_cycle(spark):
    """Each kind of failure has a cycle of its own; a text in the sheet says which it is."""

    def parse(rows):
        rows = list(rows)
        found = list(cooperative.parse_cooperative(iter(rows)))
        for failure in (FAILURES.get(c["text"]) for _, _, cells in rows for c in cells):
            if failure:
                return failure(found)
        return found

    files, rows = build()
    for n, failure in enumerate(FAILURES, 1):
        run = f"org{n:07d}_042026"
        files += [sheets.upload(f[0] + 10 * n, run, f[3], 5) for f in files[:3]]
        for file_id, sheet, content in ((1, "bradesco", DENTAL), (2, "unimed", UNIMED | {20: [failure]}), (3, "total", LEDGER)):
            rows += sheets.grid(file_id + 10 * n, run, sheet, content)
    results, errors, _ = sheets.audit(spark, files, rows, registry(parse))
    runs = {f[1] for f in files}
    assert sorted(map(tuple, errors)) == sorted((run, "custom_coop", "invoice", "PARSER_FAILED") for run in runs - {RUN})
    kept = Counter((r.run_id, r.supplier_id) for r in results)
    assert kept.keys() == {(run, "bradesco_dental") for run in runs} | {(RUN, "custom_coop")}
    assert {n for (_, supplier), n in kept.items() if supplier == "bradesco_dental"} == {9}


def test_invoices_without_rows_or_employees(spark):
    """Also that no supplier needs to have a known layout."""
    files, rows = build(unimed=None)
    files += [sheets.upload(f[0] + 10, "org0000009_032026", f[3]) for f in files]
    rows += sheets.grid(12, "org0000009_032026", "unimed", UNIMED) + sheets.grid(13, "org0000009_032026", "total", LEDGER)
    _, errors, _ = sheets.audit(spark, files, rows, registry(lambda rows: [])[2:])
    codes = {(e.run_id, e.code) for e in errors if e.supplier_id}
    assert codes == {(RUN, "UNREADABLE_WORKBOOK"), ("org0000009_032026", "EMPTY_INVOICE")}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_the_audit_of_the_given_tables_matches_brute_force(spark, name):
    folder = os.path.join(data_dir(), name)
    files, grids = inputs.load(folder)
    want = [r for r in brute_force.audit(files, grids)[0] if r[1] != "unimed"]
    # Deductions of the cooperative that are text but convert become numbers; then the known rules apply.
    numbers = {file_id: dict(of_file) for file_id, of_file in grids.items()}
    for of_file in numbers.values():
        rows = of_file.get("unimed", {})
        place = deduction_column(rows)
        of_file["unimed"] = {n: [as_number(c) if i == place else c for i, c in enumerate(rows[n])] for n in rows}
    want += [(r[0], "custom_coop", *r[2:]) for r in brute_force.audit(files, numbers)[0] if r[1] == "unimed"]
    assert Counter(map(tuple, jobs.audit_custom_supplier(spark, folder).collect())) == Counter(want)


def deduction_column(rows):
    found = [i for n in sorted(rows) for i, c in enumerate(rows[n]) if brute_force.norm(c) == "desconto colaborador"]
    return found[-1] if found else None


def as_number(cell):
    value = brute_force.convert(cell) if cell[0] == "text" else None
    return cell if value is None else ("number", None, float(value))
