"""Invoices with a layout of their own, read by a parser that the supplier's registration brings.

A parser is a function of one workbook. It gets the rows of all sheets as
``(sheet, row_no, cells)``, by sheet name and row number, where a cell is a dictionary of
``kind``, ``text`` and ``num``. It returns or yields one dictionary for each employee, with
``employee_id, billed_deduction, billed_cost, covered_lives``. It may raise any exception.

A parser that fails on a file, or returns other columns, a value of another type or an
employee twice, costs the supplier that file alone: the reason becomes a row of its own.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import INVOICE_TOTALS

COLUMNS = tuple(INVOICE_TOTALS.names)
PARSED = "file_id long, employee_id long, billed_deduction decimal(24,8), billed_cost decimal(24,8), covered_lives long, totals long, problem string"
_MONEY = pa.decimal128(24, 8)
_ARROW = pa.schema(
    [("file_id", pa.int64()), ("employee_id", pa.int64()), ("billed_deduction", _MONEY), ("billed_cost", _MONEY)]
    + [("covered_lives", pa.int64()), ("totals", pa.int64()), ("problem", pa.string())]
)
OUTPUT_ROWS = 10_000


def to_money(value: int | float | Decimal) -> Decimal:
    """An amount with eight places, rounded half up."""
    amount = Decimal(repr(value) if isinstance(value, float) else value)
    if not amount.is_finite() or abs(amount) >= 10**16:
        raise ValueError(f"{value} is no amount of money")
    return amount.quantize(Decimal("1e-8"), ROUND_HALF_UP)


def checked(found: dict, seen: set[int]) -> tuple:
    """One row of a parser's output in the order of ``COLUMNS``; raises where it breaks the rules."""
    if set(found) != set(COLUMNS):
        raise ValueError(f"columns are {sorted(map(str, found))}, not {sorted(COLUMNS)}")
    employee, deduction, cost, lives = (found[c] for c in COLUMNS)
    for name, value in (("employee_id", employee), ("covered_lives", lives)):
        if int(value) != value or abs(value) >= 2**63:
            raise ValueError(f"{name} is {value}, not a whole number")
    if employee in seen:
        raise ValueError(f"employee {employee} occurs twice")
    seen.add(employee)
    return int(employee), to_money(deduction), to_money(cost), int(lives)


def parse_files(files: DataFrame, grids: DataFrame, parser: Callable[[Iterator[tuple]], Iterable[dict]]) -> DataFrame:
    """Apply ``parser`` to each of ``files`` that has rows in ``grids``.

    Each file gives its employees' totals and one more row with ``totals``, their number, and ``problem``,
    the reason why they don't count or null. A file's rows pass through one task in order, without being held; the
    format allows a sheet about a million of them.
    """
    for module in (__name__, parser.__module__):  # executors need neither
        cloudpickle.register_pickle_by_value(sys.modules[module])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        out: list[tuple] = []
        for file_id, of_file in groupby(rows, lambda row: row[0]):
            seen: set[int] = set()
            problem = None
            try:
                for found in parser(row[1:] for row in of_file):
                    out.append((file_id, *checked(found, seen), None, None))
                    if len(out) >= OUTPUT_ROWS:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _ARROW.types)], schema=_ARROW)
                        out = []
            except Exception as failure:  # whatever a parser raises is its result for this file
                problem = f"{type(failure).__name__}: {failure}"
            out.append((file_id, None, None, None, None, len(seen), problem))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _ARROW.types)], schema=_ARROW)

    rows = grids.join(files.select("file_id"), "file_id", "left_semi").select("file_id", "sheet", "row_no", "cells")
    ordered = rows.repartition("file_id").sortWithinPartitions("file_id", "sheet", "row_no")
    return ordered.mapInArrow(parse, PARSED).join(files.select("file_id", "run_id", F.col("slot").alias("supplier_id")), "file_id")


def parse_status(parsed: DataFrame) -> DataFrame:
    """``file_id, totals, problem`` of each parsed file."""
    return parsed.where("totals is not null").select("file_id", "totals", "problem")


def parsed_totals(parsed: DataFrame) -> DataFrame:
    """Totals per employee of the files without a problem."""
    failed = parse_status(parsed).where("problem is not null")
    return parsed.where("totals is null").join(failed, "file_id", "left_anti").select("file_id", "run_id", "supplier_id", *COLUMNS)
