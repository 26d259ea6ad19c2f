"""Display formats of the report (amounts in reais, dates, status labels)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..catalog import STATUS_LABELS


def format_amount(amount: Column, signed: bool = False) -> Column:
    """Two decimals (half to even), '.' as point, no grouping; optional sign."""
    pattern = "%+.2f" if signed else "%.2f"
    return F.format_string(pattern, F.bround(amount, 2).cast("double"))


def format_reais(amount: Column, signed: bool = False) -> Column:
    return F.concat(F.lit("R$ "), format_amount(amount, signed))


def report_date_text(d: Column) -> Column:
    return F.date_format(d, "dd/MM/yyyy")


def period_tag(d: Column) -> Column:
    return F.date_format(d, "MMyyyy")


def status_label(status: Column) -> Column:
    expr = None
    for code, label in STATUS_LABELS.items():
        expr = F.when(status == code, label) if expr is None else expr.when(status == code, label)
    return expr
