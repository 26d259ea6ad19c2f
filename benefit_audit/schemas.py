"""Spark types shared by every stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Money is an exact decimal so that distributed sums do not depend on order and
# zero tests are exact.
MONEY = T.DecimalType(24, 8)
# Sums of many MONEY values.
MONEY_SUM = T.DecimalType(34, 8)
TOLERANCE = T.DecimalType(6, 4)

CELL = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("num", T.DoubleType()),
    ]
)
CELLS = T.ArrayType(CELL)

SHEET_ROWS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("cells", CELLS),
    ]
)

INVOICE_TOTALS = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("billed_deduction", MONEY),
        T.StructField("billed_cost", MONEY),
        T.StructField("covered_lives", T.LongType()),
    ]
)

RESULT_COLUMNS = [
    "run_id",
    "supplier_id",
    "employee_id",
    "employee_name",
    "expected_deduction",
    "expected_invoice",
    "expected_cost",
    "billed_deduction",
    "billed_cost",
    "covered_lives",
    "difference",
    "status",
]

ERROR_COLUMNS = ["run_id", "supplier_id", "stage", "code"]

# The same as stored, to read tables without looking into their files.
RESULT_SCHEMA = (
    "run_id string, supplier_id string, employee_id bigint, employee_name string, "
    "expected_deduction decimal(24,8), expected_invoice decimal(24,8), expected_cost decimal(24,8), "
    "billed_deduction decimal(24,8), billed_cost decimal(24,8), covered_lives bigint, "
    "difference decimal(24,8), status string"
)
ERROR_SCHEMA = "run_id string, supplier_id string, stage string, code string"


class SchemaMismatch(ValueError):
    """A DataFrame does not have the columns and types a stage requires."""


def require_columns(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Check that ``df`` carries every field of ``schema`` with its type.

    Returns ``df`` projected to exactly those fields, in schema order, so a
    plug-in loader cannot leak extra columns into the matching stage.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in present:
            problems.append(f"missing column {field.name}")
        elif present[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {present[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])
