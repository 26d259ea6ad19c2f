"""Loading the intake tables into plain Python for the brute-force checks."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq

from benefit_audit.sources.workbooks import UnreadableWorkbook, decode_workbook


def load(folder: str):
    """Intake file dicts and grids (file_id -> sheet -> row_no -> cell tuples)."""
    intake = pq.read_table(os.path.join(folder, "intake_files.parquet")).to_pylist()
    rows = pq.read_table(os.path.join(folder, "sheet_rows.parquet")).to_pylist()
    grids: dict = defaultdict(lambda: defaultdict(dict))
    for r in rows:
        grids[r["file_id"]][r["sheet"]][r["row_no"]] = [(c["kind"], c["text"], c["num"]) for c in r["cells"]]
    files = [{k: f[k] for k in ("file_id", "run_id", "path", "file_name", "arrived_at")} for f in intake]
    return files, {k: dict(v) for k, v in grids.items()} | grids_of(intake)


def grids_of(intake: list[dict]) -> dict:
    """Grids of the uploads whose content is a readable workbook."""
    grids: dict = defaultdict(lambda: defaultdict(dict))
    for f in intake:
        try:
            for sheet, row_no, cells in list(decode_workbook(f["content"])) if f["content"] is not None else []:
                grids[f["file_id"]][sheet][row_no] = list(cells)
        except UnreadableWorkbook:
            continue
    return {k: dict(v) for k, v in grids.items()}
