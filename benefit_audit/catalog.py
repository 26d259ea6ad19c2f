"""Supplier catalog: which files belong to which supplier and how to read them.

Supplier differences are data here, not code. Every stage builds its column
expressions from these specs, so adding a supplier with a known layout means
adding one ``SupplierSpec``; a supplier with a layout of its own brings a parser
for its files, as a ``PluggedSupplier``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER_SLOT = "ledger"
# Words that must all occur in a lower-cased file name for the payroll ledger.
LEDGER_KEYWORDS = ("descontos", "proventos")
LEDGER_SHEET = "total"
# Ledger top-header anchors (after normalisation).
LEDGER_KEY_HEADER = "mat"
LEDGER_NAME_HEADER = "nome"
# Sub-header words under each supplier block, searched in this order.
LEDGER_SUBHEADERS = ("fatura", "desconto", "custo")
# How many columns from the block start the sub-header search may look at.
LEDGER_BLOCK_WIDTH = 10

DEFAULT_TOLERANCE = "0.05"

# Status codes and the labels the report shows for them.
STATUS_OK = "OK"
STATUS_INVOICE_ONLY = "INVOICE_ONLY"
STATUS_LEDGER_ONLY = "LEDGER_ONLY"
STATUS_VALUE_MISMATCH = "VALUE_MISMATCH"
STATUS_LABELS = {
    STATUS_OK: "✅ OK",
    STATUS_INVOICE_ONLY: "👻 Só na fatura",
    STATUS_LEDGER_ONLY: "🔍 Só na referência",
    STATUS_VALUE_MISMATCH: "💰 Divergência de valor",
}


@dataclass(frozen=True)
class Supplier:
    """How a supplier's files are recognised by name, and its block in the ledger by label."""

    supplier_id: str
    priority: int
    keywords: tuple[str, ...]
    ledger_label: str

    @property
    def display_name(self) -> str:
        return " ".join(self.keywords).title()


@dataclass(frozen=True)
class SupplierSpec(Supplier):
    """A supplier whose invoices follow a known layout.

    ``line_rule`` is ``"truthy"`` (drop empty or zero deductions, parse numeric
    text, fail the file on unreadable amounts) or ``"numeric"`` (keep numeric
    deductions only, zero included; non-numeric cost counts as 0).
    ``cost_pick`` says whether the first or the last matching cost header wins.
    """

    sheet: str
    key_header: str
    deduction_header: str
    cost_headers: tuple[str, ...]
    cost_pick: str
    first_data_offset: int
    line_rule: str
    require_all_columns: bool


@dataclass(frozen=True)
class PluggedSupplier(Supplier):
    """A supplier whose invoices only its own ``parser`` can read; see ``operators.parsers``.

    ``version`` must change whenever the parser's results do: stored results of another version
    are not reused.
    """

    version: str
    parser: Callable[[Iterator[tuple]], Iterable[dict]] = field(repr=False)


INVOICE_KEY_HEADER = "matricula titular"

# The built-in suppliers, in routing priority order.
BUILT_IN_SUPPLIERS: tuple[SupplierSpec, ...] = (
    SupplierSpec(
        supplier_id="bradesco_dental",
        priority=1,
        keywords=("bradesco", "dental"),
        ledger_label="bradesco dental",
        sheet="bradesco",
        key_header=INVOICE_KEY_HEADER,
        deduction_header="desconto colaborador",
        cost_headers=("x", "custo"),
        cost_pick="first",
        first_data_offset=2,
        line_rule="truthy",
        require_all_columns=False,
    ),
    SupplierSpec(
        supplier_id="bradesco_saude",
        priority=2,
        keywords=("bradesco", "saude"),
        ledger_label="bradesco sa",
        sheet="bradesco",
        key_header=INVOICE_KEY_HEADER,
        deduction_header="desconto colaborador",
        cost_headers=("x", "custo"),
        cost_pick="first",
        first_data_offset=2,
        line_rule="truthy",
        require_all_columns=False,
    ),
    SupplierSpec(
        supplier_id="unimed",
        priority=3,
        keywords=("unimed",),
        ledger_label="unimed",
        sheet="unimed",
        key_header=INVOICE_KEY_HEADER,
        deduction_header="desconto colaborador",
        cost_headers=("custo atlantico",),
        cost_pick="last",
        first_data_offset=1,
        line_rule="numeric",
        require_all_columns=True,
    ),
)


def supplier_ids(suppliers=BUILT_IN_SUPPLIERS) -> list[str]:
    return [s.supplier_id for s in suppliers]


def with_known_layout(suppliers) -> tuple[SupplierSpec, ...]:
    return tuple(s for s in suppliers if isinstance(s, SupplierSpec))


def with_own_parser(suppliers) -> tuple[PluggedSupplier, ...]:
    return tuple(s for s in suppliers if isinstance(s, PluggedSupplier))


def expected_sheet_expr(slot_col, suppliers=BUILT_IN_SUPPLIERS):
    """Sheet name a file of the given slot must contain (exact match)."""
    expr = F.when(slot_col == F.lit(LEDGER_SLOT), F.lit(LEDGER_SHEET))
    for s in with_known_layout(suppliers):
        expr = expr.when(slot_col == F.lit(s.supplier_id), F.lit(s.sheet))
    return expr


def display_name_expr(supplier_col, suppliers=BUILT_IN_SUPPLIERS):
    expr = None
    for s in suppliers:
        branch = (supplier_col == F.lit(s.supplier_id), F.lit(s.display_name))
        expr = F.when(*branch) if expr is None else expr.when(*branch)
    return expr


def supplier_catalog(spark: SparkSession, suppliers=BUILT_IN_SUPPLIERS) -> DataFrame:
    """The catalog as a small table, ordered by priority."""
    rows = [
        (
            s.supplier_id,
            s.priority,
            list(s.keywords),
            s.ledger_label,
            getattr(s, "sheet", None),
            s.display_name,
            getattr(s, "line_rule", None),
        )
        for s in suppliers
    ]
    schema = (
        "supplier_id string, priority int, keywords array<string>, ledger_label string, "
        "sheet string, display_name string, line_rule string"
    )
    return spark.createDataFrame(rows, schema).orderBy("priority")
