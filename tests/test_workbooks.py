"""Decoding workbook bytes into typed sheet rows, alone and as a Spark job."""

import io
import zipfile

import pytest

from benefit_audit.sources import grids, workbooks
from benefit_audit.sources.workbooks import UnreadableWorkbook, decode_contents, decode_workbook

from . import xlsx_writer


def rows_of(content):
    return {(s, r): cells for s, r, cells in decode_workbook(content)}


def test_cell_kinds_and_positions():
    book = xlsx_writer.workbook(
        {
            "bradesco": {
                1: {1: "  Matricula Titular ", 3: 12.5},
                2: {2: True, 3: False, 4: ("error", "#REF!")},
                4: {1: ("date", 46023), 2: ("formula", "SUM(A1:A2)", 42), 3: ("formula_str", "A1", "x")},
                5: {1: ("inline", " inline text ")},
                6: {1: ("blank",)},
            },
            "resumo": {2: {1: "Total"}},
        }
    )
    got = rows_of(book)
    assert got[("bradesco", 1)] == [("text", "  Matricula Titular ", None), ("empty", None, None), ("number", None, 12.5)]
    assert got[("bradesco", 2)] == [
        ("empty", None, None),
        ("bool", "TRUE", 1.0),
        ("bool", "FALSE", 0.0),
        ("error", "#REF!", None),
    ]
    assert got[("bradesco", 4)] == [("date", "2026-01-01", None), ("number", None, 42.0), ("text", "x", None)]
    assert got[("bradesco", 5)] == [("text", " inline text ", None)]
    # A row holding only blank cells is absent, and row numbers keep their gaps.
    assert ("bradesco", 6) not in got and ("bradesco", 3) not in got
    assert got[("resumo", 2)] == [("text", "Total", None)]


def test_1904_dates():
    book = xlsx_writer.workbook({"s": {1: {1: ("date", 0)}}}, date1904=True)
    assert rows_of(book)[("s", 1)] == [("date", "1904-01-01", None)]


@pytest.mark.parametrize(
    "content",
    [b"", b"%PDF-1.4 made-up bytes", b"PK\x03\x04 truncated archive", b"\x00lock"],
)
def test_unreadable_bytes(content):
    with pytest.raises(UnreadableWorkbook):
        list(decode_workbook(content))


def test_spark_job_reports_unreadable_files(spark):
    good = xlsx_writer.workbook({"unimed": {1: {1: "Matricula Titular"}, 2: {1: 101}}})
    files = spark.createDataFrame(
        [(1, "org1_012026", good), (2, "org1_012026", b"made-up bytes, not a workbook")],
        "file_id bigint, run_id string, content binary",
    )
    out = decode_contents(files).collect()
    rows = sorted((r.file_id, r.sheet, r.row_no) for r in out if r.sheet is not None)
    assert rows == [(1, "unimed", 1), (1, "unimed", 2)]
    status = {r.file_id: r.problem is None for r in out if r.sheet is None}
    assert status == {1: True, 2: False}


def test_rows_of_a_workbook_that_proves_damaged_are_withdrawn(spark, monkeypatch, tmp_path):
    """Tasks pass a few rows on at a time, so damage in the second sheet is found after the first has gone."""
    monkeypatch.setattr(workbooks, "OUTPUT_ROWS", 3)
    good = xlsx_writer.workbook({"unimed": {n: {1: n} for n in range(1, 9)}, "total": {1: {1: "x"}}})
    damaged = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(good)) as old, zipfile.ZipFile(damaged, "w") as new:
        for name in old.namelist():
            content = old.read(name)
            new.writestr(name, content[:-20] if name.endswith("sheet2.xml") else content)  # damaged on purpose
    rows = [(1, "a", good), (2, "a", damaged.getvalue()), (3, "a", b"made-up bytes"), (4, "a", good)]
    contents = spark.createDataFrame(rows, "file_id bigint, run_id string, content binary").coalesce(1)
    grids.write_decoded(contents, str(tmp_path))
    found = grids.read_decoded(spark, str(tmp_path))
    kept = sorted((r.file_id, r.sheet, r.row_no) for r in workbooks.decoded_rows(found).collect())
    assert kept == sorted((f, *at) for f in (1, 4) for at in [*(("unimed", n) for n in range(1, 9)), ("total", 1)])
    assert {(r.file_id, r.readable) for r in workbooks.decode_status(found).collect()} == {(1, True), (2, False), (3, False), (4, True)}
    assert [r.file_id for r in spark.read.parquet(f"{tmp_path}/withdrawn").collect()] == [2]
