"""The audit plan: per-file work once, then per-scope selection and matching.

Everything that depends only on a file (its header, layout, lines, ledger
rows and its own failure, if any) is computed once per file. What depends on
the set of files a cycle had - winners, readiness, errors and results - is
computed per *scope*: a cycle (``run_id``) for the monthly audit, or a
request (``request_id, run_id, tolerance``) when each request sees only the
files that had arrived when it was made. One Spark plan handles any number of
cycles, suppliers and requests.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..catalog import (
    BUILT_IN_SUPPLIERS,
    DEFAULT_TOLERANCE,
    LEDGER_SHEET,
    LEDGER_SLOT,
    supplier_ids,
    with_known_layout,
    with_own_parser,
)
from ..operators import layout, ledger, lines, parsers, routing
from ..operators.matching import match, with_status
from ..schemas import RESULT_COLUMNS, TOLERANCE
from ..sources.grids import Grids
from ..sources.storage import Stager

# Failure codes in the order they are checked; the first that applies is reported.
INVOICE_CODES = (
    "UNREADABLE_WORKBOOK",
    "SHEET_NOT_FOUND",
    "HEADER_NOT_FOUND",
    "COLUMNS_MISSING",
    "BAD_NUMBER",
    "EMPTY_INVOICE",
)
# Reported for a supplier's own parser that failed on its invoice or broke the rules of its output.
PARSER_FAILED = "PARSER_FAILED"
LEDGER_CODES = (
    "UNREADABLE_WORKBOOK",
    "SHEET_NOT_FOUND",
    "SUPPLIER_BLOCK_NOT_FOUND",
    "SUBCOLUMNS_NOT_FOUND",
    "EMPTY_LEDGER",
)
NO_SUPPLIER_SUCCEEDED = "NO_SUPPLIER_SUCCEEDED"


class FileAudit:
    """Per-file artifacts for the routed files in ``routed``.

    The tables that need a pass over the grid (headers, per-employee totals,
    ledger rows) and the layouts that such a pass looks up are staged through
    ``stage`` so each is computed once and later stages plan against the staged
    table rather than its lineage; cheap projections of them (flags, statuses) are not.
    """

    def __init__(self, routed: DataFrame, grids: Grids, stage: Stager, suppliers=BUILT_IN_SUPPLIERS):
        self.routed = routed
        self.grids = grids
        self.stage = stage
        self.suppliers = suppliers
        self.known = with_known_layout(suppliers)
        self.plugged = with_own_parser(suppliers)
        sheets = sorted({s.sheet for s in self.known} | {LEDGER_SHEET})
        # Only the sheets some slot needs; this filter reaches the Parquet scan.
        self.rows = grids.rows.where(F.col("sheet").isin(*sheets))

    @cached_property
    def readable(self) -> DataFrame:
        return self.stage(
            self.grids.readable.join(self.routed.select("file_id"), "file_id", "left_semi"), "readable"
        )

    @cached_property
    def headers(self) -> DataFrame:
        routed = self.routed.where(F.col("slot").isin(LEDGER_SLOT, *supplier_ids(self.known)))
        return self.stage(layout.locate_headers(routed, self.rows, self.readable, self.known), "headers")

    @cached_property
    def invoice_layouts(self) -> DataFrame:
        # Written without the headers' cells, so small that every task can hold it and the grid stays where it is.
        return self.stage(layout.resolve_invoice_layouts(self.headers, self.known), "invoice_layouts")

    @cached_property
    def ledger_blocks(self) -> DataFrame:
        return self.stage(layout.resolve_ledger_blocks(self.headers, self.suppliers), "ledger_blocks")

    @cached_property
    def invoice_rows(self) -> DataFrame:
        """Row-level view of every invoice data row (not staged; used by audits)."""
        return lines.invoice_rows(self.invoice_layouts, self.rows, self.known)

    @cached_property
    def employee_totals(self) -> DataFrame:
        return self.stage(lines.employee_totals(self.invoice_rows), "employee_totals")

    @cached_property
    def line_flags(self) -> DataFrame:
        return lines.file_line_flags(self.employee_totals)

    @cached_property
    def parsed(self) -> DataFrame:
        """What the suppliers' own parsers made of their files."""
        found = [
            parsers.parse_files(self.routed.where(F.col("slot") == s.supplier_id), self.grids.rows, s.parser) for s in self.plugged
        ]
        return self.stage(reduce(DataFrame.unionByName, found), "parsed")

    @cached_property
    def totals_by_file(self) -> DataFrame:
        totals = lines.clean_totals(self.employee_totals, self.line_flags)
        return totals.unionByName(parsers.parsed_totals(self.parsed)) if self.plugged else totals

    @cached_property
    def invoice_lines(self) -> DataFrame:
        return lines.invoice_lines(self.invoice_rows, self.line_flags)

    @cached_property
    def ledger_key_rows(self) -> DataFrame:
        return ledger.ledger_key_rows(self.ledger_blocks, self.rows)

    @cached_property
    def ledger_rows(self) -> DataFrame:
        return self.stage(ledger.ledger_rows(self.ledger_key_rows, self.ledger_blocks), "ledger_rows")

    @cached_property
    def invoice_status(self) -> DataFrame:
        """``file_id, code`` for every routed invoice file; code null when usable."""
        files = self.routed.where(F.col("slot").isin(*supplier_ids(self.known))).select("file_id")
        readable = self.readable.withColumn("_readable", F.lit(True))
        h = self.headers.select("file_id", "sheet_found", "header_row")
        lay = self.invoice_layouts.select("file_id", "missing")
        j = (
            files.join(readable, "file_id", "left")
            .join(h, "file_id", "left")
            .join(lay, "file_id", "left")
            .join(self.line_flags, "file_id", "left")
        )
        code = (
            F.when(F.col("_readable").isNull(), F.lit("UNREADABLE_WORKBOOK"))
            .when(~F.coalesce("sheet_found", F.lit(False)), F.lit("SHEET_NOT_FOUND"))
            .when(F.col("header_row").isNull(), F.lit("HEADER_NOT_FOUND"))
            .when(F.size(F.coalesce("missing", F.array().cast("array<string>"))) > 0, F.lit("COLUMNS_MISSING"))
            .when(F.coalesce("bad_number", F.lit(False)), F.lit("BAD_NUMBER"))
            .when(F.coalesce("kept_lines", F.lit(0)) == 0, F.lit("EMPTY_INVOICE"))
        )
        known = j.select("file_id", code.alias("code"))
        return known.unionByName(self.parser_status) if self.plugged else known

    @cached_property
    def parser_status(self) -> DataFrame:
        """``file_id, code`` for every invoice that its supplier's own parser reads."""
        files = self.routed.where(F.col("slot").isin(*supplier_ids(self.plugged))).select("file_id")
        code = (
            F.when(F.col("totals").isNull(), F.lit("UNREADABLE_WORKBOOK"))
            .when(F.col("problem").isNotNull(), F.lit(PARSER_FAILED))
            .when(F.col("totals") == 0, F.lit("EMPTY_INVOICE"))
        )
        return files.join(parsers.parse_status(self.parsed), "file_id", "left").select("file_id", code.alias("code"))

    @cached_property
    def ledger_status(self) -> DataFrame:
        """``file_id, supplier_id, code`` for every routed ledger file and supplier.

        A resolved block yields one ledger row per keyed data row, so a block
        with no ledger rows means the ledger has no keyed row (EMPTY_LEDGER).
        """
        sup = F.explode(F.array(*[F.lit(s) for s in supplier_ids(self.suppliers)])).alias("supplier_id")
        files = self.routed.where(F.col("slot") == LEDGER_SLOT).select("file_id", sup)
        readable = self.readable.withColumn("_readable", F.lit(True))
        h = self.headers.select("file_id", "sheet_found", "header_row")
        blocks = self.ledger_blocks.select(
            "file_id", "supplier_id", "block_col", "invoice_col", "deduction_col", "cost_col"
        )
        counts = self.ledger_rows.groupBy("file_id", "supplier_id").agg(F.count(F.lit(1)).alias("key_rows"))
        j = (
            files.join(readable, "file_id", "left")
            .join(h, "file_id", "left")
            .join(blocks, ["file_id", "supplier_id"], "left")
            .join(counts, ["file_id", "supplier_id"], "left")
        )
        code = (
            F.when(F.col("_readable").isNull(), F.lit("UNREADABLE_WORKBOOK"))
            .when(~F.coalesce("sheet_found", F.lit(False)), F.lit("SHEET_NOT_FOUND"))
            .when(F.col("header_row").isNull() | F.col("block_col").isNull(), F.lit("SUPPLIER_BLOCK_NOT_FOUND"))
            .when(
                F.col("invoice_col").isNull() | F.col("deduction_col").isNull() | F.col("cost_col").isNull(),
                F.lit("SUBCOLUMNS_NOT_FOUND"),
            )
            .when(F.coalesce("key_rows", F.lit(0)) == 0, F.lit("EMPTY_LEDGER"))
        )
        return j.select("file_id", "supplier_id", code.alias("code"))


class ScopedAudit:
    """Winners, readiness, errors and results for each scope.

    ``scope_files`` holds routed file rows (``file_id, path, file_name,
    arrived_at, slot``) tagged with the ``keys`` columns; a subclass that
    derives winners and readiness another way may pass None. ``tolerance`` names a
    key column holding each scope's tolerance, or is None for the default.
    ``own_files`` tells that no two scopes can have seen the same files.
    """

    def __init__(
        self,
        files: FileAudit,
        scope_files: DataFrame | None,
        keys: list[str],
        tolerance: str | None = None,
        stage: Stager | None = None,
        own_files: bool = False,
    ):
        self.own_files = own_files
        self.files = files
        # Scope tables go to the scope's own stage folder: per-file tables may be shared.
        self.stage = stage or files.stage
        self.scope_files = scope_files
        self.keys = keys
        self.tolerance = tolerance

    @cached_property
    def winners(self) -> DataFrame:
        return routing.latest_file_per_slot(self.scope_files, self.keys)

    @cached_property
    def readiness(self) -> DataFrame:
        return routing.cycle_readiness(self.scope_files, self.keys, self.files.suppliers)

    @cached_property
    def pairs(self) -> DataFrame:
        """Per ready scope and invoiced supplier: its invoice file, the ledger file, and the failure code."""
        ready = self.readiness.where("ready").select(*self.keys)
        invoices = (
            self.winners.where(F.col("slot") != LEDGER_SLOT)
            .join(ready, self.keys, "left_semi")
            .select(*self.keys, F.col("slot").alias("supplier_id"), F.col("file_id").alias("invoice_file_id"))
        )
        ledgers = self.winners.where(F.col("slot") == LEDGER_SLOT).select(
            *self.keys, F.col("file_id").alias("ledger_file_id")
        )
        inv_status = self.files.invoice_status.select(
            F.col("file_id").alias("invoice_file_id"), F.col("code").alias("invoice_code")
        )
        led_status = self.files.ledger_status.select(
            F.col("file_id").alias("ledger_file_id"), "supplier_id", F.col("code").alias("ledger_code")
        )
        pairs = (
            invoices.join(ledgers, self.keys)
            .join(inv_status, "invoice_file_id", "left")
            .join(led_status, ["ledger_file_id", "supplier_id"], "left")
            .withColumn(
                "stage",
                F.when(F.col("invoice_code").isNotNull(), F.lit("invoice")).when(
                    F.col("ledger_code").isNotNull(), F.lit("ledger")
                ),
            )
            .withColumn("code", F.coalesce("invoice_code", "ledger_code"))
        )
        return self.stage(pairs, "pairs")

    @cached_property
    def errors(self) -> DataFrame:
        """One row per failing (scope, supplier) and one per scope where nothing succeeded."""
        pairs = self.pairs
        failed = pairs.where(F.col("code").isNotNull()).select(*self.keys, "supplier_id", "stage", "code")
        nothing = (
            pairs.groupBy(*self.keys)
            .agg(F.count_if(F.col("code").isNull()).alias("_ok"))
            .where(F.col("_ok") == 0)
            .select(
                *self.keys,
                F.lit(None).cast("string").alias("supplier_id"),
                F.lit("cycle").alias("stage"),
                F.lit(NO_SUPPLIER_SUCCEEDED).alias("code"),
            )
        )
        return failed.unionByName(nothing)

    @cached_property
    def matched(self) -> DataFrame:
        """Matched and classified rows of every successful (scope, supplier), with their row in the ledger.

        Scopes that saw the same two files share one match; only its outcome is repeated for each of them.
        Where this can't be, the rows carry their scope from the start and none has to find it afterwards.
        """
        ok = self.pairs.where(F.col("code").isNull()).select(*self.keys, "supplier_id", "invoice_file_id", "ledger_file_id")
        sides = ["ledger_file_id", "invoice_file_id", "supplier_id"]
        compared = ok if self.own_files else ok.select(*sides).distinct()
        scope = [*self.keys, "supplier_id"] if self.own_files else sides
        ledger_side = compared.join(
            self.files.ledger_rows.select(
                F.col("file_id").alias("ledger_file_id"),
                "supplier_id",
                F.col("row_no").alias("ledger_row"),
                "employee_id",
                "employee_name",
                "expected_deduction",
                "expected_invoice",
                "expected_cost",
            ),
            ["ledger_file_id", "supplier_id"],
        )
        invoice_side = compared.join(
            self.files.totals_by_file.select(
                F.col("file_id").alias("invoice_file_id"),
                "employee_id",
                "billed_deduction",
                "billed_cost",
                "covered_lives",
            ),
            "invoice_file_id",
        )
        tol = F.col(self.tolerance) if self.tolerance else F.lit(DEFAULT_TOLERANCE).cast(TOLERANCE)
        files = [c for c in sides if c not in scope]
        matched = match(ledger_side.drop(*files), invoice_side.drop(*files), scope)
        return with_status(matched if self.own_files else matched.join(ok, sides), tol).drop(*sides[:2])

    @cached_property
    def results(self) -> DataFrame:
        return self.matched.drop("ledger_row")


class CycleAudit(ScopedAudit):
    """The monthly audit: one scope per cycle, over all of its files."""

    def __init__(self, routed: DataFrame, grids: Grids, stage: Stager, suppliers=BUILT_IN_SUPPLIERS):
        keys = ["run_id"]
        routed = stage(routed, "routed")
        winners = stage(routing.latest_file_per_slot(routed, keys), "winners")
        interest = routed.join(winners.select("file_id"), "file_id", "left_semi")
        super().__init__(FileAudit(interest, grids, stage, suppliers), routed, keys, stage=stage, own_files=True)
        self.__dict__["winners"] = winners

    @cached_property
    def results(self) -> DataFrame:
        return self.matched.select(*RESULT_COLUMNS)

    @cached_property
    def errors(self) -> DataFrame:
        return super().errors.select("run_id", "supplier_id", "stage", "code")
