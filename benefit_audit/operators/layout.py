"""Layout discovery: expected sheet, header row and column positions.

Positions are discovered per file from header text and kept as data (one small
row per file), so one plan serves every layout. All searches are array
expressions over a row's cells; nothing is collected to the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..catalog import (
    BUILT_IN_SUPPLIERS,
    LEDGER_BLOCK_WIDTH,
    LEDGER_KEY_HEADER,
    LEDGER_NAME_HEADER,
    LEDGER_SLOT,
    LEDGER_SUBHEADERS,
    expected_sheet_expr,
)
from ..functions.cells import cell_norm


def _first_position(cells: Column, test) -> Column:
    """1-based position of the first cell passing ``test(cell, position)``; null if none."""
    return F.array_min(F.transform(cells, lambda c, i: F.when(test(c, i + 1), i + 1)))


def _last_position(cells: Column, test) -> Column:
    return F.array_max(F.transform(cells, lambda c, i: F.when(test(c, i + 1), i + 1)))


def _row_text(cells: Column) -> Column:
    """All text of a row, lower-cased, in one string (a cheap, compiled prefilter)."""
    return F.lower(F.concat_ws("\u0001", cells.getField("text")))


def _has_norm(cells: Column, word: str) -> Column:
    """Whether some text cell normalises to ``word``.

    The exact test trims Unicode white space with a regular expression inside
    an array lambda, which is slow; rows whose text does not even contain the
    word are rejected first by a plain substring test on the whole row.
    """
    exact = F.exists(cells, lambda c: F.coalesce(cell_norm(c) == word, F.lit(False)))
    return _row_text(cells).contains(word) & exact


def _invoice_anchor(cells: Column, suppliers) -> Column:
    words = sorted({s.key_header for s in suppliers})
    cond = None
    for w in words:
        c = _has_norm(cells, w)
        cond = c if cond is None else cond | c
    return cond


def expected_sheets(routed: DataFrame, suppliers=BUILT_IN_SUPPLIERS) -> DataFrame:
    """Routed files with the sheet name their slot requires."""
    return routed.where(F.col("slot").isNotNull()).withColumn(
        "expected_sheet", expected_sheet_expr(F.col("slot"), suppliers)
    )


def sheet_of_interest(grids: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of each file's expected sheet: ``files`` has ``file_id, expected_sheet``."""
    return grids.join(
        files.select("file_id", F.col("expected_sheet").alias("sheet"), "slot"), ["file_id", "sheet"]
    )


def heading_rows(grids: DataFrame, suppliers=BUILT_IN_SUPPLIERS) -> DataFrame:
    """Rows that may be a header, or the one below a ledger's, by one look at the text of each row.

    These are a few for each sheet, so only they need to meet their file's other data.
    """
    words = {*(s.key_header for s in suppliers), LEDGER_NAME_HEADER, LEDGER_SUBHEADERS[0]}
    return grids.where(_row_text(F.col("cells")).rlike("|".join(map(re.escape, sorted(words)))))


def locate_headers(routed: DataFrame, grids: DataFrame, readable: DataFrame, suppliers=BUILT_IN_SUPPLIERS) -> DataFrame:
    """One row per routed file with a grid.

    ``sheet_found`` tells whether the expected sheet has any row; ``header_row``
    is the first row holding the anchors (``matricula titular`` for invoices,
    ``mat`` and ``nome`` for the ledger); ``header_cells`` are that row's cells, and for a ledger
    ``below_cells`` those of the row after it.
    """
    files = expected_sheets(routed, suppliers).join(readable.select("file_id"), "file_id", "left_semi")
    cells, is_ledger = F.col("cells"), F.col("slot") == LEDGER_SLOT
    anchor = F.when(
        is_ledger, _has_norm(cells, LEDGER_KEY_HEADER) & _has_norm(cells, LEDGER_NAME_HEADER)
    ).otherwise(_invoice_anchor(cells, suppliers))
    # A row without the word "fatura" resolves no block, exactly like a missing row.
    below = is_ledger & _row_text(cells).contains(LEDGER_SUBHEADERS[0])
    # Rows that may be a header, or the one below it, meet at the header's row number.
    none = F.lit(None).cast(grids.schema["cells"].dataType)
    part = lambda at, header, under: F.struct(at.cast("int").alias("at"), header.alias("header"), under.alias("under"))
    parts = F.array(
        F.when(anchor, part(F.col("row_no"), cells, none)),
        F.when(below, part(F.col("row_no") - 1, none, cells)),
    )
    found = (
        sheet_of_interest(heading_rows(grids, suppliers), files)
        .select("file_id", F.explode(F.filter(parts, lambda p: p.isNotNull())).alias("p"))
        .groupBy("file_id", "p.at")
        .agg(F.max("p.header").alias("header"), F.max("p.under").alias("under"))
        .where(F.col("header").isNotNull())
        .groupBy("file_id")
        .agg(F.min(F.struct("at", "header", "under")).alias("h"))
    )
    sheets = grids.select("file_id", F.col("sheet").alias("expected_sheet")).distinct().withColumn("_sheet", F.lit(True))
    return files.join(sheets, ["file_id", "expected_sheet"], "left").join(found, "file_id", "left").select(
        "file_id",
        "run_id",
        "slot",
        "expected_sheet",
        F.col("_sheet").isNotNull().alias("sheet_found"),
        F.col("h.at").alias("header_row"),
        F.col("h.header").alias("header_cells"),
        F.col("h.under").alias("below_cells"),
    )


def resolve_invoice_layouts(headers: DataFrame, suppliers=BUILT_IN_SUPPLIERS) -> DataFrame:
    """Column positions of key, deduction and cost in each invoice header.

    ``missing`` lists unresolved roles for suppliers that require all three.
    """
    cells = F.col("header_cells")
    slot = F.col("slot")
    key_col = deduction_col = cost_col = offset = F.when(F.lit(False), 0)
    require = F.when(F.lit(False), False)
    for s in suppliers:
        is_s = slot == s.supplier_id
        k = _last_position(cells, lambda c, p, w=s.key_header: F.coalesce(cell_norm(c) == w, F.lit(False)))
        d = _last_position(cells, lambda c, p, w=s.deduction_header: F.coalesce(cell_norm(c) == w, F.lit(False)))
        pick = _first_position if s.cost_pick == "first" else _last_position
        c_ = pick(
            cells,
            lambda c, p, ws=s.cost_headers: F.coalesce(cell_norm(c).isin(*ws), F.lit(False)),
        )
        key_col = key_col.when(is_s, k)
        deduction_col = deduction_col.when(is_s, d)
        cost_col = cost_col.when(is_s, c_)
        offset = offset.when(is_s, s.first_data_offset)
        require = require.when(is_s, s.require_all_columns)
    positioned = (
        headers.where((slot != LEDGER_SLOT) & F.col("header_row").isNotNull())
        .withColumn("key_col", key_col.cast("int"))
        .withColumn("deduction_col", deduction_col.cast("int"))
        .withColumn("cost_col", cost_col.cast("int"))
    )
    roles = F.array(
        F.when(F.col("key_col").isNull(), F.lit("key")),
        F.when(F.col("deduction_col").isNull(), F.lit("deduction")),
        F.when(F.col("cost_col").isNull(), F.lit("cost")),
    )
    return positioned.select(
        "file_id",
        "run_id",
        "slot",
        "expected_sheet",
        "header_row",
        "key_col",
        "deduction_col",
        "cost_col",
        (F.col("header_row") + offset).cast("int").alias("first_data_row"),
        F.when(require, F.filter(roles, lambda r: r.isNotNull()))
        .otherwise(F.array().cast("array<string>"))
        .alias("missing"),
    )


def resolve_ledger_blocks(headers: DataFrame, suppliers=BUILT_IN_SUPPLIERS) -> DataFrame:
    """Each supplier's block in a ledger's two-row header.

    One row per ledger file with a header row and per catalog supplier. The
    sub-header search runs from the block start over ``LEDGER_BLOCK_WIDTH``
    columns and may run into the next block, as the layout rules allow.
    """
    ledgers = headers.where((F.col("slot") == LEDGER_SLOT) & F.col("header_row").isNotNull())
    labels = F.explode(
        F.array(*[F.struct(F.lit(s.supplier_id).alias("supplier_id"), F.lit(s.ledger_label).alias("label")) for s in suppliers])
    ).alias("sup")
    cells = F.col("header_cells")
    sub = F.coalesce(F.col("below_cells"), F.array().cast(headers.schema["below_cells"].dataType))
    block = F.col("block_col")
    fatura, desconto, custo = LEDGER_SUBHEADERS

    def within(prev, p, word, c):
        lo = p >= block if prev is None else p > prev
        return F.coalesce(
            lo & (p <= block + (LEDGER_BLOCK_WIDTH - 1)) & cell_norm(c).contains(word), F.lit(False)
        )

    return (
        ledgers.select("*", labels)
        .withColumn("supplier_id", F.col("sup.supplier_id"))
        .withColumn(
            "key_col",
            _first_position(cells, lambda c, p: F.coalesce(cell_norm(c) == LEDGER_KEY_HEADER, F.lit(False))).cast("int"),
        )
        .withColumn(
            "name_col",
            _first_position(cells, lambda c, p: F.coalesce(cell_norm(c) == LEDGER_NAME_HEADER, F.lit(False))).cast("int"),
        )
        .withColumn(
            "block_col",
            _first_position(
                cells,
                lambda c, p: F.coalesce((c.kind == "text") & F.lower(c.text).contains(F.col("sup.label")), F.lit(False)),
            ).cast("int"),
        )
        .withColumn("invoice_col", _first_position(sub, lambda c, p: within(None, p, fatura, c)).cast("int"))
        .withColumn(
            "deduction_col", _first_position(sub, lambda c, p: within(F.col("invoice_col"), p, desconto, c)).cast("int")
        )
        .withColumn(
            "cost_col", _first_position(sub, lambda c, p: within(F.col("deduction_col"), p, custo, c)).cast("int")
        )
        .select(
            "file_id",
            "run_id",
            "supplier_id",
            "header_row",
            "key_col",
            "name_col",
            "block_col",
            "invoice_col",
            "deduction_col",
            "cost_col",
            (F.col("header_row") + 2).cast("int").alias("first_data_row"),
        )
    )


def header_variants(headers: DataFrame, routed: DataFrame) -> DataFrame:
    """How each slot's header rows vary across files (layout drift)."""
    normalized = F.transform(
        F.col("header_cells"), lambda c: F.coalesce(cell_norm(c), F.lit(""))
    )
    last = F.array_max(F.transform(normalized, lambda t, i: F.when(t != "", i + 1)))
    header = F.when(last.isNull(), F.array().cast("array<string>")).otherwise(F.slice(normalized, 1, last))
    return (
        headers.where(F.col("header_row").isNotNull())
        .join(routed.select("file_id", "arrived_at"), "file_id")
        .groupBy("slot", header.alias("header"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
