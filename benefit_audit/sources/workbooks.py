"""Decoding ``.xlsx`` workbooks into typed sheet rows on the executors.

Spark has no Excel source, so the bytes are decoded inside ``mapInArrow``: each
task reads whole files (a workbook cannot be split), parses the Office Open
XML parts with the standard library, and emits one Arrow row per non-empty
physical sheet row in the ``sheet_rows`` schema. Everything after this stage
is native Spark.

Each input file also yields one status row (``sheet`` null) telling whether it
was a readable workbook, so unreadable uploads are reported, not dropped.
"""

from __future__ import annotations

import datetime as _dt
import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import CELLS

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_M = "{%s}" % _MAIN_NS

# Built-in number formats that display dates or times (ECMA-376 18.8.30).
_BUILTIN_DATE_FORMATS = set(range(14, 23)) | set(range(27, 37)) | set(range(45, 48)) | set(range(50, 59))
_CELL_REF = re.compile(r"([A-Za-z]+)(\d+)")

DECODED_SCHEMA = (
    "file_id bigint, run_id string, sheet string, row_no int, "
    f"cells {CELLS.simpleString()}, problem string"
)

_ARROW_CELL = pa.struct([("kind", pa.string()), ("text", pa.string()), ("num", pa.float64())])
_ARROW_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("run_id", pa.string()),
        ("sheet", pa.string()),
        ("row_no", pa.int32()),
        ("cells", pa.list_(_ARROW_CELL)),
        ("problem", pa.string()),
    ]
)


class UnreadableWorkbook(ValueError):
    """The bytes are not an ``.xlsx`` workbook this decoder can read."""


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n


def _is_date_format(code: str) -> bool:
    """True when a custom number format shows a date or time."""
    code = re.sub(r'"[^"]*"', "", code)  # quoted literals
    code = re.sub(r"\[[^\]]*\]", "", code)  # colours, conditions, locales
    code = re.sub(r"\\.", "", code)  # escaped characters
    code = code.split(";")[0]
    return bool(re.search(r"[dmyhsDMYHS]", code)) and "General" not in code


def _serial_to_date(serial: float, date1904: bool) -> str:
    days = int(serial // 1)
    if date1904:
        base = _dt.date(1904, 1, 1)
    elif days < 60:
        # Serial 60 is the non-existent 29 February 1900; earlier serials are one day off.
        base = _dt.date(1899, 12, 31)
    else:
        base = _dt.date(1899, 12, 30)
    return (base + _dt.timedelta(days=days)).isoformat()


def _read_xml(zf: zipfile.ZipFile, name: str):
    try:
        data = zf.read(name)
    except KeyError:
        return None
    return ET.fromstring(data)


def _relationships(zf: zipfile.ZipFile, part: str) -> dict[str, str]:
    folder, base = posixpath.split(part)
    root = _read_xml(zf, posixpath.join(folder, "_rels", base + ".rels"))
    rels = {}
    if root is None:
        return rels
    for rel in root.iter("{%s}Relationship" % _PKG_REL_NS):
        target = rel.get("Target", "")
        if target.startswith("/"):
            resolved = target.lstrip("/")
        else:
            resolved = posixpath.normpath(posixpath.join(folder, target))
        rels[rel.get("Id")] = resolved
    return rels


def _shared_strings(zf: zipfile.ZipFile, name: str | None) -> list[str]:
    if not name:
        return []
    root = _read_xml(zf, name)
    if root is None:
        return []
    out = []
    for si in root.iter(_M + "si"):
        # Plain <t>, or rich-text runs <r><t>; phonetic runs <rPh> are not part of the value.
        parts = []
        for child in si:
            if child.tag == _M + "t":
                parts.append(child.text or "")
            elif child.tag == _M + "r":
                for t in child.iter(_M + "t"):
                    parts.append(t.text or "")
        out.append("".join(parts))
    return out


def _date_styles(zf: zipfile.ZipFile, name: str | None) -> list[bool]:
    """For each cell style index, whether it formats numbers as dates."""
    if not name:
        return []
    root = _read_xml(zf, name)
    if root is None:
        return []
    custom = {}
    numfmts = root.find(_M + "numFmts")
    if numfmts is not None:
        for nf in numfmts.iter(_M + "numFmt"):
            custom[int(nf.get("numFmtId", "0"))] = nf.get("formatCode", "")
    xfs = root.find(_M + "cellXfs")
    flags = []
    if xfs is not None:
        for xf in xfs.iter(_M + "xf"):
            fmt = int(xf.get("numFmtId", "0"))
            if fmt in custom:
                flags.append(_is_date_format(custom[fmt]))
            else:
                flags.append(fmt in _BUILTIN_DATE_FORMATS)
    return flags


def _cell_value(c, shared: list[str], date_styles: list[bool], date1904: bool):
    t = c.get("t", "n")
    v = c.find(_M + "v")
    raw = v.text if v is not None else None
    if t == "inlineStr":
        node = c.find(_M + "is")
        if node is None:
            return ("empty", None, None)
        return ("text", "".join(x.text or "" for x in node.iter(_M + "t")), None)
    if raw is None:
        return ("empty", None, None)
    if t == "s":
        return ("text", shared[int(raw)], None)
    if t in ("str", "inlineStr"):
        return ("text", raw, None)
    if t == "b":
        flag = raw.strip() in ("1", "true")
        return ("bool", "TRUE" if flag else "FALSE", 1.0 if flag else 0.0)
    if t == "e":
        return ("error", raw, None)
    if t == "d":
        return ("date", raw[:10], None)
    num = float(raw)
    style = int(c.get("s", "0"))
    if style < len(date_styles) and date_styles[style]:
        try:
            return ("date", _serial_to_date(num, date1904), None)
        except (OverflowError, ValueError):  # beyond the calendar, shown as ##### in a sheet
            return ("error", "#NUM!", None)
    return ("number", None, num)


def _sheet_rows(zf, part, shared, date_styles, date1904) -> Iterator[tuple[int, list]]:
    """Yield (row_no, cells) for every non-empty row of one worksheet part."""
    next_row = 1
    with zf.open(part) as fh:
        for _, elem in ET.iterparse(fh, events=("end",)):
            if elem.tag != _M + "row":
                continue
            row_no = int(elem.get("r") or next_row)
            next_row = row_no + 1
            cells: dict[int, tuple] = {}
            next_col = 1
            for c in elem.iter(_M + "c"):
                ref = c.get("r")
                m = _CELL_REF.match(ref) if ref else None
                col = _column_number(m.group(1)) if m else next_col
                next_col = col + 1
                cells[col] = _cell_value(c, shared, date_styles, date1904)
            elem.clear()
            filled = [col for col, cell in cells.items() if cell[0] != "empty"]
            if not filled:
                continue
            width = max(filled)
            row = [cells.get(col, ("empty", None, None)) for col in range(1, width + 1)]
            yield row_no, row


def decode_workbook(content: bytes) -> Iterator[tuple[str, int, list]]:
    """Yield (sheet, row_no, cells) for every non-empty row of every sheet.

    Raises ``UnreadableWorkbook`` when the bytes are not an ``.xlsx`` file.
    Cells are ``(kind, text, num)`` tuples, trailing empty cells removed.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        names = set(zf.namelist())
    except (zipfile.BadZipFile, OSError, ValueError) as exc:
        raise UnreadableWorkbook(f"not a zip archive: {exc}") from exc
    root_rels = _relationships(zf, "")
    workbook_part = next(
        (p for p in root_rels.values() if p.endswith(".xml") and "workbook" in p.lower()),
        "xl/workbook.xml",
    )
    if workbook_part not in names:
        raise UnreadableWorkbook("archive has no workbook part")
    try:
        wb = ET.fromstring(zf.read(workbook_part))
    except ET.ParseError as exc:
        raise UnreadableWorkbook(f"workbook part is not XML: {exc}") from exc
    rels = _relationships(zf, workbook_part)
    folder = posixpath.dirname(workbook_part)
    shared_part = next((p for p in rels.values() if p.lower().endswith("sharedstrings.xml")), None)
    styles_part = next((p for p in rels.values() if p.lower().endswith("styles.xml")), None)
    if shared_part is None and posixpath.join(folder, "sharedStrings.xml") in names:
        shared_part = posixpath.join(folder, "sharedStrings.xml")
    if styles_part is None and posixpath.join(folder, "styles.xml") in names:
        styles_part = posixpath.join(folder, "styles.xml")
    try:
        shared = _shared_strings(zf, shared_part)
        date_styles = _date_styles(zf, styles_part)
    except ET.ParseError as exc:
        raise UnreadableWorkbook(f"damaged workbook part: {exc}") from exc
    pr = wb.find(_M + "workbookPr")
    date1904 = pr is not None and pr.get("date1904", "0") in ("1", "true")
    sheets = wb.find(_M + "sheets")
    if sheets is None:
        raise UnreadableWorkbook("workbook lists no sheets")
    for sheet in sheets.iter(_M + "sheet"):
        name = sheet.get("name")
        part = rels.get(sheet.get("{%s}id" % _REL_NS))
        if part is None or part not in names:
            continue
        try:
            for row_no, cells in _sheet_rows(zf, part, shared, date_styles, date1904):
                yield name, row_no, cells
        except (ET.ParseError, IndexError, ValueError) as exc:
            raise UnreadableWorkbook(f"damaged sheet {name!r}: {exc}") from exc


# Sheet rows that a task holds before it passes them on.
OUTPUT_ROWS = 2000

# What the standard library raises for damaged archives and parts.
DAMAGE = (
    zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, OSError, KeyError, ValueError, OverflowError,
    NotImplementedError, RuntimeError,
)


def _decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []

    def flush() -> pa.RecordBatch:
        columns = [pa.array(column, kind) for column, kind in zip(zip(*held), _ARROW_SCHEMA.types)]
        held.clear()
        return pa.RecordBatch.from_arrays(columns, schema=_ARROW_SCHEMA)

    for file_id, run_id, content in (row for batch in batches for row in zip(*batch.columns)):
        file_id, run_id, passed_on, start, problem = file_id.as_py(), run_id.as_py(), 0, len(held), None
        try:
            for sheet, row_no, cells in decode_workbook(content.as_py()):
                held.append((file_id, run_id, sheet, row_no, [{"kind": k, "text": t, "num": n} for k, t, n in cells], None))
                if len(held) >= OUTPUT_ROWS:
                    passed_on += len(held) - start
                    start = 0
                    yield flush()
        except (UnreadableWorkbook, *DAMAGE) as exc:
            problem = str(exc) or "unreadable"
            del held[start:]
        held.append((file_id, run_id, None, passed_on if problem else None, None, problem))
    if held:
        yield flush()


def decode_contents(files: DataFrame) -> DataFrame:
    """Decode ``file_id, run_id, content`` rows.

    Output has the ``sheet_rows`` columns plus ``problem``; rows with a null
    ``sheet`` are one status row per file (``problem`` null when readable).
    A task passes rows on as it reads them. If a workbook then proves damaged, the ``row_no`` of
    its status row says how many rows must be withdrawn; see ``grids.read_decoded``.
    The decoder is shipped to the executors by value, so they need only the
    standard library and pyarrow, not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return files.select("file_id", "run_id", "content").mapInArrow(_decode_partition, DECODED_SCHEMA)


def decoded_rows(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("sheet").isNotNull()).select("file_id", "run_id", "sheet", "row_no", "cells")


def decode_status(decoded: DataFrame) -> DataFrame:
    """One row per decoded file: ``file_id, run_id, readable, problem``."""
    return decoded.where(F.col("sheet").isNull()).select(
        "file_id", "run_id", F.col("problem").isNull().alias("readable"), "problem"
    )
