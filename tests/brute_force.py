"""A plain-Python statement of the audit rules, used to check the Spark jobs.

It walks each cycle, file and row with ordinary loops and Decimal arithmetic,
with no Spark involved, so agreement with the distributed plan is evidence
that both read the rules the same way.
"""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, InvalidOperation

Q8 = Decimal("0.00000001")
Q4 = Decimal("0.0001")
EDGE = re.compile(r"^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$")
DEC = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")

SUPPLIERS = [
    # id, words, ledger label, sheet, cost headers, cost pick, offset, rule
    ("bradesco_dental", ("bradesco", "dental"), "bradesco dental", "bradesco", ("x", "custo"), "first", 2, "truthy"),
    ("bradesco_saude", ("bradesco", "saude"), "bradesco sa", "bradesco", ("x", "custo"), "first", 2, "truthy"),
    ("unimed", ("unimed",), "unimed", "unimed", ("custo atlantico",), "last", 1, "numeric"),
]
SPEC = {s[0]: s for s in SUPPLIERS}


def slot_of(name: str):
    n = name.lower()
    if "descontos" in n and "proventos" in n:
        return "ledger"
    for sid, words, *_ in SUPPLIERS:
        if all(w in n for w in words):
            return sid
    return None


def norm(cell):
    if cell is None or cell[0] != "text":
        return None
    return EDGE.sub("", cell[1]).lower()


def numeric(cell):
    return cell is not None and cell[0] in ("number", "bool")


def truthy(cell):
    if cell is None:
        return False
    kind, text, num = cell
    if kind == "empty":
        return False
    if kind == "text":
        return text != ""
    if kind in ("number", "bool"):
        return num != 0
    return True


def money_num(x: float) -> Decimal:
    return Decimal(repr(float(x))).quantize(Q8, rounding=ROUND_HALF_UP)


def convert(cell):
    """Bradesco conversion: number, bool or decimal text; None when it cannot convert."""
    if numeric(cell):
        return money_num(cell[2])
    if cell is not None and cell[0] == "text":
        t = EDGE.sub("", cell[1])
        if DEC.match(t):
            try:
                d = Decimal(t).quantize(Q8, rounding=ROUND_HALF_UP)
            except InvalidOperation:
                return None
            if abs(d) < Decimal(10) ** 16:
                return d
    return None


def at(cells, pos):
    if pos is None or pos < 1 or pos > len(cells):
        return None
    return cells[pos - 1]


def parse_invoice(grid, slot):
    """(code, totals) for one invoice grid: totals maps employee -> [ded, cost, lives]."""
    sid, _, _, sheet, cost_headers, pick, offset, rule = SPEC[slot]
    if grid is None:
        return "UNREADABLE_WORKBOOK", None
    rows = grid.get(sheet)
    if not rows:
        return "SHEET_NOT_FOUND", None
    header = None
    for rn in sorted(rows):
        if any(norm(c) == "matricula titular" for c in rows[rn]):
            header = rn
            break
    if header is None:
        return "HEADER_NOT_FOUND", None
    hcells = rows[header]
    key = ded = cost = None
    for i, c in enumerate(hcells, start=1):
        n = norm(c)
        if n == "matricula titular":
            key = i
        if n == "desconto colaborador":
            ded = i
        if n in cost_headers and (pick == "last" or cost is None):
            cost = i
    if rule == "numeric" and None in (key, ded, cost):
        return "COLUMNS_MISSING", None
    totals = {}
    bad = False
    for rn in sorted(rows):
        if rn < header + offset:
            continue
        cells = rows[rn]
        k, d, c = at(cells, key), at(cells, ded), at(cells, cost)
        if not (numeric(k) and k[2] != 0):
            continue
        if rule == "truthy":
            if not truthy(d):
                continue
            dv = convert(d)
            cv = convert(c) if truthy(c) else Decimal(0)
            if dv is None or cv is None:
                bad = True
                continue
        else:
            if not numeric(d):
                continue
            dv = money_num(d[2])
            cv = money_num(c[2]) if numeric(c) else Decimal(0)
        emp = int(k[2])
        t = totals.setdefault(emp, [Decimal(0), Decimal(0), 0])
        t[0] += dv
        t[1] += cv
        t[2] += 1
    if bad:
        return "BAD_NUMBER", None
    if not totals:
        return "EMPTY_INVOICE", None
    return None, totals


def parse_ledger(grid, supplier):
    """(code, rows) for one ledger grid and supplier: rows are (employee, name, ded, inv, cost)."""
    label = SPEC[supplier][2]
    if grid is None:
        return "UNREADABLE_WORKBOOK", None
    rows = grid.get("total")
    if not rows:
        return "SHEET_NOT_FOUND", None
    header = None
    for rn in sorted(rows):
        ns = [norm(c) for c in rows[rn]]
        if "mat" in ns and "nome" in ns:
            header = rn
            break
    if header is None:
        return "SUPPLIER_BLOCK_NOT_FOUND", None
    hcells = rows[header]
    ns = [norm(c) for c in hcells]
    key = ns.index("mat") + 1
    name = ns.index("nome") + 1
    block = None
    for i, c in enumerate(hcells, start=1):
        if c is not None and c[0] == "text" and label in c[1].lower():
            block = i
            break
    if block is None:
        return "SUPPLIER_BLOCK_NOT_FOUND", None
    sub = rows.get(header + 1, [])
    inv = ded = cost = None
    for j in range(block, block + 10):
        n = norm(at(sub, j))
        if n is None:
            continue
        if inv is None:
            if "fatura" in n:
                inv = j
        elif ded is None:
            if "desconto" in n:
                ded = j
        elif cost is None:
            if "custo" in n:
                cost = j
                break
    if None in (inv, ded, cost):
        return "SUBCOLUMNS_NOT_FOUND", None
    out = []
    for rn in sorted(rows):
        if rn < header + 2:
            continue
        cells = rows[rn]
        k = at(cells, key)
        if not (numeric(k) and k[2] != 0):
            continue
        nm = at(cells, name)

        def amount(p):
            c = at(cells, p)
            return money_num(c[2]) if numeric(c) else Decimal(0)

        out.append((int(k[2]), nm[1] if nm is not None and nm[0] == "text" else None, amount(ded), amount(inv), amount(cost)))
    if not out:
        return "EMPTY_LEDGER", None
    return None, out


def audit(files, grids, tolerance=Decimal("0.05")):
    """``files``: dicts with file_id, run_id, path, file_name, arrived_at.
    ``grids``: file_id -> sheet -> row_no -> cells (tuples), for readable files.
    Returns (results, errors) as lists of tuples."""
    by_run = defaultdict(list)
    for f in files:
        f = dict(f, slot=slot_of(f["file_name"]))
        by_run[f["run_id"]].append(f)
    results, errors = [], []
    for run, fs in by_run.items():
        winners = {}
        for f in fs:
            if f["slot"] is None:
                continue
            w = winners.get(f["slot"])
            if w is None or (f["arrived_at"], f["path"]) > (w["arrived_at"], w["path"]):
                winners[f["slot"]] = f
        invoiced = [s for s in SPEC if s in winners]
        if "ledger" not in winners or not invoiced:
            continue
        ledger_grid = grids.get(winners["ledger"]["file_id"])
        succeeded = 0
        for sid in invoiced:
            code, totals = parse_invoice(grids.get(winners[sid]["file_id"]), sid)
            if code:
                errors.append((run, sid, "invoice", code))
                continue
            lcode, lrows = parse_ledger(ledger_grid, sid)
            if lcode:
                errors.append((run, sid, "ledger", lcode))
                continue
            succeeded += 1
            seen = set()
            for emp, name, ded, inv, cost in lrows:
                t = totals.get(emp)
                seen.add(emp)
                billed = t[0] if t else Decimal(0)
                results.append(row(run, sid, emp, name, ded, inv, cost, billed, t[1] if t else None, t[2] if t else None, tolerance))
            for emp, t in totals.items():
                if emp not in seen:
                    results.append(row(run, sid, emp, None, Decimal(0), None, None, t[0], t[1], t[2], tolerance))
        if succeeded == 0:
            errors.append((run, None, "cycle", "NO_SUPPLIER_SUCCEEDED"))
    return results, errors


def row(run, sid, emp, name, expected, inv, cost, billed, billed_cost, lives, tolerance):
    diff = (billed - expected).quantize(Q4, rounding=ROUND_HALF_EVEN)
    if abs(diff) <= tolerance:
        status = "OK"
    elif expected == 0:
        status = "INVOICE_ONLY"
    elif billed == 0:
        status = "LEDGER_ONLY"
    else:
        status = "VALUE_MISMATCH"
    q = lambda v: None if v is None else Decimal(v).quantize(Q8)
    return (run, sid, emp, name, q(expected), q(inv), q(cost), q(billed), q(billed_cost), lives, q(diff), status)
