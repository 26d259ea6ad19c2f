"""A plugged-in supplier: the health cooperative, read by a parser that also accepts numbers written as text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

from ..catalog import BUILT_IN_SUPPLIERS, PluggedSupplier

SHEET = "unimed"
KEY, DEDUCTION, COST = "matricula titular", "desconto colaborador", "custo atlantico"
# Texts that count as numbers, once white space is trimmed.
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def amount(cell: dict | None, read_text: bool) -> Decimal | None:
    """A cell as an amount with eight places; None where it holds none."""
    value = None
    if cell and cell["kind"] in ("number", "bool"):
        value = Decimal(repr(cell["num"]))
    elif cell and cell["kind"] == "text" and read_text and NUMBER.fullmatch(cell["text"].strip()):
        value = Decimal(cell["text"].strip())
    if value is None or not value.is_finite() or value.adjusted() > 15:
        return None
    return value.quantize(Decimal("1e-8"), ROUND_HALF_UP)


def parse_cooperative(rows: Iterator[tuple]) -> Iterator[dict]:
    """Deductions, costs and covered lives per employee; each row with a numeric key and a deduction is one life."""
    columns, totals = None, {}
    for sheet, _, cells in rows:
        if sheet != SHEET:
            continue
        if columns is None:
            places = {cell["text"].strip().lower(): n for n, cell in enumerate(cells) if cell["kind"] == "text"}
            if KEY in places:
                columns = places[KEY], places[DEDUCTION], places[COST]
            continue
        key, deduction, cost = (cells[n] if n < len(cells) else None for n in columns)
        deduction = amount(deduction, read_text=True)
        if not key or key["kind"] not in ("number", "bool") or not key["num"] or abs(key["num"]) >= 2**63 or deduction is None:
            continue
        total = totals.setdefault(int(key["num"]), [Decimal(0), Decimal(0), 0])
        total[0] += deduction
        total[1] += amount(cost, read_text=False) or 0
        total[2] += 1
    if columns is None:
        raise ValueError(f"sheet {SHEET!r} has no heading {KEY!r}")
    for employee, (deduction, cost, lives) in totals.items():
        yield {"employee_id": employee, "billed_deduction": deduction, "billed_cost": cost, "covered_lives": lives}


COOPERATIVE = PluggedSupplier(
    supplier_id="custom_coop", priority=3, keywords=("unimed",), ledger_label="unimed", version="1", parser=parse_cooperative
)
# The built-in suppliers with the cooperative's own parser in place of its known layout.
SUPPLIERS = (*(s for s in BUILT_IN_SUPPLIERS if s.supplier_id != "unimed"), COOPERATIVE)
