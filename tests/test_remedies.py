"""Revised invoices, lives without an employee number and fixable failures against plain Python, on the given tables."""

import os
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from benefit_audit.functions.folding import fold
from benefit_audit.operators import lines, remedies
from benefit_audit.plans import jobs

from . import brute_force, inputs, sheets
from .conftest import data_dir
from .test_small_cases import RUN, build

NAMES = ["sf0.01", "odd"]


def plain_fold(text):
    left = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c)).lower()
    return brute_force.EDGE.sub("", re.sub(r"[\s\x1c-\x1f]+", " ", left))


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_folding(spark):
    texts = ["  Matrícula  TITULAR ", "Ação é ñ Å ệ", "plain", "", " \t", "한글 ß", "👍É"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", fold(F.col("t")).alias("f")).collect()
    assert {r.t: r.f for r in got if "한" not in r.t} == {t: plain_fold(t) for t in texts if "한" not in t}


@pytest.mark.parametrize("name", NAMES)
def test_invoice_revisions(spark, name):
    folder = os.path.join(data_dir(), name)
    files, grids = inputs.load(folder)
    usable = defaultdict(list)
    for f in files:
        slot = brute_force.slot_of(f["file_name"])
        if slot in brute_force.SPEC:
            code, totals = brute_force.parse_invoice(grids.get(f["file_id"]), slot)
            if not code:
                usable[f["run_id"], slot].append((f["arrived_at"], f["path"], f["file_id"], totals))
    want = Counter()
    for (run, slot), sent in usable.items():
        sent.sort(key=lambda s: s[:3])
        for (*_, old_id, old), (*_, new_id, new) in zip(sent, sent[1:]):
            for employee in old.keys() | new.keys():
                a, b = old.get(employee), new.get(employee)
                if a != b:
                    change = "added" if not a else "removed" if not b else "changed"
                    a, b = a or [None] * 3, b or [None] * 3
                    want[new_id, old_id, run, slot, employee, change, a[0], b[0], a[1], b[1], a[2], b[2]] += 1
    assert rows(jobs.invoice_revisions(spark, folder)) == want


@pytest.mark.parametrize("name", NAMES)
def test_unassigned_lives(spark, name):
    folder = os.path.join(data_dir(), name)
    files, grids = inputs.load(folder)
    winners = {}
    for f in files:
        slot = brute_force.slot_of(f["file_name"])
        if slot in ("bradesco_dental", "bradesco_saude"):
            best = winners.setdefault((f["run_id"], slot), f)
            winners[f["run_id"], slot] = max(best, f, key=lambda x: (x["arrived_at"], x["path"]))
    lines, families = [], defaultdict(set)
    for (run, slot), f in winners.items():
        sheet = grids.get(f["file_id"], {}).get("bradesco", {})
        header = next((n for n in sorted(sheet) if "matricula titular" in map(brute_force.norm, sheet[n])), None)
        heads = [brute_force.norm(c) for c in sheet[header]] if header else []
        if "certif." not in heads:
            continue
        last = lambda word: max((i for i, h in enumerate(heads, 1) if h == word), default=None)
        for n in sorted(sheet):
            cell = brute_force.at(sheet[n], heads.index("certif.") + 1)
            text = brute_force.EDGE.sub("", cell[1]) if cell and cell[0] == "text" else ""
            if n < header + 2 or not re.fullmatch("[0-9]+/[0-9]+", text):
                continue
            key = brute_force.at(sheet[n], last("matricula titular"))
            family = run.rpartition("_")[0], slot, text.split("/")[0]
            if brute_force.numeric(key) and key[2]:
                families[family].add(int(key[2]))
            else:
                deduction = brute_force.convert(brute_force.at(sheet[n], last("desconto colaborador")))
                lines.append(((f["file_id"], run, slot, n, text), family, deduction))
    want = Counter()
    for line, family, deduction in lines:
        found = families[family]
        want[*line, len(found), min(found) if len(found) == 1 else None, deduction] += 1
    assert rows(jobs.unassigned_lives(spark, folder)) == want


@pytest.mark.parametrize("name", NAMES)
def test_fixable_failures(spark, name):
    folder = os.path.join(data_dir(), name)
    files, grids = inputs.load(folder)
    results, errors = brute_force.audit(files, grids)
    fold_cell = lambda c: ("text", plain_fold(c[1]) or c[1], None) if c[0] == "text" else c
    folded = {}
    for file_id, sheets in grids.items():
        folded[file_id] = {}
        for sheet in sorted(sheets, key=lambda s: (s == plain_fold(s), [-ord(c) for c in s])):  # the one that counts comes last
            folded[file_id][plain_fold(sheet)] = {n: [fold_cell(c) for c in cells] for n, cells in sheets[sheet].items()}
    again, _ = brute_force.audit([f | {"file_name": plain_fold(f["file_name"])} for f in files], folded)
    codes, before = {e[:2]: e[3] for e in errors}, {r[:2] for r in results}
    want = {}
    for r in again:
        if r[:2] not in before:
            employees, divergent = want.setdefault(r[:2], (set(), []))
            employees.add(r[2])
            divergent += [r] * (r[-1] != "OK")
    assert rows(jobs.fixable_failures(spark, folder)) == Counter(
        (*k, codes.get(k), len(employees), len(divergent)) for k, (employees, divergent) in want.items()
    )
    assert want or name != "sf0.01"


def test_amounts_and_keys_out_of_range_are_reported(spark):
    files, rows = build()
    rows += sheets.grid(1, RUN, "bradesco", {30: [None, 101, 1, 1e30, 5], 31: [None, 1e30, 1, 2, 3]})
    rows += sheets.grid(2, RUN, "unimed", {30: [101, 5, 1e17], 31: ["no key", 1e30, 1]})
    rows += sheets.grid(3, RUN, "total", {30: [101, "A", 1, 2, 3, 4, -1e20, 5], 31: [0, "B", 1e30]})
    _, _, cycle = sheets.audit(spark, files, rows)
    found = remedies.amounts_out_of_range(cycle.files.invoice_rows, cycle.files.ledger_key_rows, cycle.files.ledger_blocks)
    assert sorted((r.supplier_id, r.row_no, r.role, r.amount) for r in found.collect()) == [
        ("bradesco_dental", 30, "deduction", 1e30), ("unimed", 30, "cost", 1e17), ("unimed", 30, "expected_deduction", -1e20)
    ]
    dropped = {(r.file_id, r.row_no): r.reason for r in lines.dropped_lines(cycle.files.invoice_rows).collect()}
    assert (dropped[1, 31], dropped[1, 11]) == ("key_out_of_range", "key_zero")
