"""Cycle ids, employers and calendar months.

A cycle id is ``<employer>_<MMYYYY>``. Months are compared through a month
index (``year * 12 + month - 1``) so that December precedes January.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def employer_of(run_id: Column) -> Column:
    """Everything before the last underscore."""
    return F.regexp_extract(run_id, r"^(.*)_[^_]*$", 1)


def period_of(run_id: Column) -> Column:
    """The last six characters, MMYYYY."""
    return F.substring(run_id, -6, 6)


def month_index(period: Column) -> Column:
    """MMYYYY to a month counter; null when the text is not a month."""
    month = F.substring(period, 1, 2).try_cast("int")
    year = F.substring(period, 3, 4).try_cast("int")
    return F.when((month >= 1) & (month <= 12), year * 12 + month - 1)


def period_from_index(index: Column) -> Column:
    """Month counter back to MMYYYY."""
    month = F.pmod(index, F.lit(12)) + 1
    year = F.floor(index / 12).cast("int")
    return F.concat(F.lpad(month.cast("string"), 2, "0"), F.lpad(year.cast("string"), 4, "0"))


def month_end(run_id: Column) -> Column:
    """Midnight UTC at the start of the month after the cycle's month."""
    after = period_from_index(month_index(period_of(run_id)) + 1)
    return F.make_timestamp(
        F.substring(after, 3, 4).try_cast("int"),
        F.substring(after, 1, 2).try_cast("int"),
        F.lit(1),
        F.lit(0),
        F.lit(0),
        F.lit(0),
        F.lit("UTC"),
    )


def utc_date(at: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int"))
