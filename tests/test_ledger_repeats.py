"""Employees that one ledger lists more than once."""

from benefit_audit.operators.ledger import duplicate_ledger_rows

ROWS = "file_id long, run_id string, employee_id long, cells array<struct<kind: string, text: string, num: double>>"


def test_repeated_employees_are_counted_and_compared(spark):
    a, b, empty = ("number", None, 1.0), ("number", None, 2.0), ("empty", None, None)
    rows = [
        (1, "x_012026", 10, [a]),
        (1, "x_012026", 10, [a, empty]),  # trailing empty cells make no difference
        (1, "x_012026", 11, [a]),
        (1, "x_012026", 11, [b]),
        (1, "x_012026", 11, [a]),
        (1, "x_012026", 12, [a]),
        (2, "y_012026", 12, [a]),  # once in each of two ledgers
    ]
    found = duplicate_ledger_rows(spark.createDataFrame(rows, ROWS)).collect()
    assert sorted(map(tuple, found)) == [(1, "x_012026", 10, 2, True), (1, "x_012026", 11, 3, False)]
