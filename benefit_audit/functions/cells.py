"""Tests and conversions on typed sheet cells.

A cell is ``struct<kind, text, num>`` with ``kind`` one of ``empty``,
``number``, ``text``, ``bool``, ``date`` or ``error``. A missing cell (past
the end of a row, or at an unresolved position) is a null struct and behaves
like an empty cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import MONEY

# Unicode white space at either end of a string (what Python's str.strip()
# removes: the Unicode White_Space set plus the separators U+001C..U+001F).
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"
_INNER_SPACE = r"(?U)[\s\x{1c}-\x{1f}]+"
# Text a Bradesco amount may hold: optionally signed decimal with '.' and an
# optional exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def strip_space(text: Column) -> Column:
    return F.regexp_replace(text, _EDGE_SPACE, "")


def norm_text(text: Column) -> Column:
    """Header normalisation: trim Unicode white space, lower-case; accents kept."""
    return F.lower(strip_space(text))


def squash_name(text: Column) -> Column:
    """Runs of white space become one space, ends trimmed, lower-cased."""
    return F.lower(strip_space(F.regexp_replace(text, _INNER_SPACE, " ")))


def cell_norm(cell: Column) -> Column:
    """Normalised text of a text cell; null for any other cell."""
    return F.when(cell.kind == "text", norm_text(cell.text))


def is_text(cell: Column) -> Column:
    return F.coalesce(cell.kind == "text", F.lit(False))


def is_numeric(cell: Column) -> Column:
    """A number or a Boolean (Booleans count as 1 and 0)."""
    return F.coalesce(cell.kind.isin("number", "bool"), F.lit(False))


def is_number(cell: Column) -> Column:
    return F.coalesce(cell.kind == "number", F.lit(False))


def is_truthy(cell: Column) -> Column:
    """Not empty, not '' text, not numeric zero, not false."""
    return F.coalesce(
        F.when(cell.kind == "empty", F.lit(False))
        .when(cell.kind == "text", cell.text != "")
        .when(cell.kind.isin("number", "bool"), cell.num != 0)
        .when(cell.kind.isin("date", "error"), F.lit(True)),
        F.lit(False),
    )


def is_numeric_nonzero(cell: Column) -> Column:
    """A number other than zero that fits an employee key."""
    return is_numeric(cell) & F.coalesce(cell.num != 0, F.lit(False)) & to_key(cell).isNotNull()


def to_key(cell: Column) -> Column:
    """Employee key: the numeric value truncated toward zero; null beyond the range of keys."""
    return cell.num.try_cast("long")


def numeric_money(cell: Column) -> Column:
    """Money from a number or Boolean cell; null for anything else."""
    return F.when(is_numeric(cell), cell.num.try_cast(MONEY))


def beyond_money(cell: Column) -> Column:
    """Whether a cell holds a number that no amount of money can, which the audit otherwise reads as nothing."""
    return is_numeric(cell) & cell.num.isNotNull() & numeric_money(cell).isNull()


def text_money(cell: Column) -> Column:
    """Money parsed from numeric text (surrounding white space allowed)."""
    stripped = strip_space(cell.text)
    return F.when(
        (cell.kind == "text") & stripped.rlike(_DECIMAL_TEXT), stripped.try_cast(MONEY)
    )


def convertible_money(cell: Column) -> Column:
    """Money from a number, a Boolean or numeric text; null when it cannot convert."""
    return F.coalesce(numeric_money(cell), text_money(cell))


def numeric_or_zero(cell: Column) -> Column:
    """Money from a numeric cell, or 0 for anything else."""
    return F.coalesce(numeric_money(cell), F.lit(0).cast(MONEY))


def cell_at(cells: Column, position: Column) -> Column:
    """The cell at a 1-based position; null when the position is null or past the end."""
    return F.try_element_at(cells, position)


def trim_trailing_empty(cells: Column) -> Column:
    """Drop empty cells at the end of a row, so rows compare by content."""
    last = F.array_max(
        F.transform(cells, lambda c, i: F.when(F.coalesce(c.kind, F.lit("empty")) != "empty", i + 1))
    )
    return F.when(last.isNull(), F.slice(cells, 1, 0)).otherwise(F.slice(cells, 1, last))
