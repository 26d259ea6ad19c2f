"""Benefit invoice audit on Spark.

Compares the monthly benefit invoices sent by health and dental suppliers with
payroll's ledger of expected employee deductions, employee by employee, for any
number of employers and months at once, and reports the differences.

Layers:

* ``sources``    read the intake tables, decode ``.xlsx`` bytes into typed sheet
                 rows, and write result tables.
* ``functions``  column expressions: cell tests, header normalisation, money
                 parsing, periods and display formats.
* ``operators``  DataFrame -> DataFrame steps: routing, layout discovery, line
                 cleaning, loaders, matching, reports and trends.
* ``plans``      whole jobs that wire operators together, one per report.
* ``streaming``  Structured Streaming versions of intake, readiness, request
                 processing and running the audit again.
"""

__all__ = ["catalog", "schemas"]
