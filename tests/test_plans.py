"""What plans must keep to, whatever the data."""

import datetime as dt
import re

from benefit_audit.operators import layout, routing

from . import sheets
from .test_small_cases import build


def test_headers_and_ledger_blocks_come_from_one_pass_over_the_grid(spark, tmp_path):
    files, rows = build()
    spark.createDataFrame(rows, sheets.SHEET_ROWS).write.parquet(f"{tmp_path}/grid")
    grid = spark.read.parquet(f"{tmp_path}/grid")
    routed = routing.route_files(spark.createDataFrame(files, sheets.INTAKE).drop("content"))
    readable = routed.select("file_id")
    blocks = layout.resolve_ledger_blocks(layout.locate_headers(routed, grid, readable))
    plan = blocks._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation ") == 1
    assert {r.supplier_id for r in blocks.where("block_col is not null").collect()} == {"bradesco_dental", "unimed"}


def test_no_task_orders_all_uploads_of_a_cycle(spark):
    """Uploads and requests of one cycle and supplier are dealt out by day."""
    files = [sheets.upload(n, "org1_032026", "unimed.xlsx")[:4] + (dt.datetime(2026, 4, 1 + n % 20, n % 24), None) for n in range(400)]
    routed = routing.route_files(spark.createDataFrame(files, sheets.INTAKE).drop("content"))
    moments = [(n, "org1_032026", dt.datetime(2026, 4, 1 + n % 28, 12)) for n in range(60)]
    found = routing.winners_as_of(routed, spark.createDataFrame(moments, "request_id long, run_id string, requested_at timestamp"))
    got = {r.request_id: (r.file_id, r.candidates) for r in found.collect()}
    for n, _, at in moments:
        seen = [(f[4], f[2], f[0]) for f in files if f[4] <= at]
        assert got.get(n) == ((max(seen)[2], len(seen)) if seen else None)
    windows = re.findall(r"Window \[.*windowspecdefinition\(([^)]*?) ASC", found._jdf.queryExecution().optimizedPlan().toString())
    # Only the daily totals meet across days.
    assert any("_day" in w and "_t" in w for w in windows) and not any("_t" in w and "_day" not in w for w in windows)
