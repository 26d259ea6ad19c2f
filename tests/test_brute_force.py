"""The monthly audit agrees with a plain-Python statement of its rules on the given tables."""

import os
from collections import Counter

import pytest

from benefit_audit.plans import jobs

from . import brute_force, inputs
from .conftest import data_dir


def as_tuples(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_results_and_errors_match_brute_force(spark, name):
    folder = os.path.join(data_dir(), name)
    files, grids = inputs.load(folder)
    want_results, want_errors = brute_force.audit(files, grids)
    got_results = as_tuples(jobs.reconcile_cycles(spark, folder))
    got_errors = as_tuples(jobs.cycle_error_report(spark, folder))
    assert got_errors == Counter(want_errors)
    missing = Counter(want_results) - got_results
    extra = got_results - Counter(want_results)
    assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])


def _requests(folder):
    import pyarrow.parquet as pq

    seen = {}
    for r in pq.read_table(os.path.join(folder, "audit_requests.parquet")).to_pylist():
        seen[r["request_id"]] = r
    return list(seen.values())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_request_outcomes_and_exports_match_brute_force(spark, name):
    from decimal import Decimal

    folder = os.path.join(data_dir(), name)
    files, grids = inputs.load(folder)
    reqs = _requests(folder)
    want_outcomes = Counter()
    for q in reqs:
        mine = [f for f in files if f["run_id"] == q["run_id"] and f["arrived_at"] <= q["requested_at"]]
        tol = q["tolerance"] if q["tolerance"] is not None else Decimal("0.05")
        results, errors = brute_force.audit(mine, grids, tol)
        slots = {brute_force.slot_of(f["file_name"]) for f in mine}
        ready = "ledger" in slots and bool(slots & set(brute_force.SPEC))
        want_outcomes[(
            q["request_id"], q["run_id"], ready,
            len({r[1] for r in results}), sum(1 for e in errors if e[1] is not None),
            len(results), sum(1 for r in results if r[-1] != "OK"),
        )] += 1
    assert as_tuples(jobs.process_audit_requests(spark, folder)) == want_outcomes

    latest = {}
    for q in reqs:
        k = q["run_id"]
        if k not in latest or (q["requested_at"], q["request_id"]) > (latest[k]["requested_at"], latest[k]["request_id"]):
            latest[k] = q
    names = {"bradesco_dental": "Bradesco Dental", "bradesco_saude": "Bradesco Saude", "unimed": "Unimed"}
    want_export = Counter()
    for q in latest.values():
        if not q["export_results"]:
            continue
        mine = [f for f in files if f["run_id"] == q["run_id"] and f["arrived_at"] <= q["requested_at"]]
        tol = q["tolerance"] if q["tolerance"] is not None else Decimal("0.05")
        day = q["report_date"] or q["requested_at"].date()
        for r in brute_force.audit(mine, grids, tol)[0]:
            want_export[(names[r[1]], *r, day.strftime("%m%Y"))] += 1
    assert as_tuples(jobs.export_results(spark, folder)) == want_export
