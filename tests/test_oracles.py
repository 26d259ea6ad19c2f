"""Routing and request reports agree with their SQL statements run on DuckDB."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from benefit_audit.operators import requests, routing
from benefit_audit.plans import jobs

from .conftest import data_dir

CASES = {
    "route_files": routing.ROUTE_FILES_SQL,
    "unrecognized_files": routing.UNRECOGNIZED_FILES_SQL,
    "latest_file_per_slot": routing.LATEST_FILE_PER_SLOT_SQL,
    "cycle_readiness": routing.CYCLE_READINESS_SQL,
    "superseded_files": routing.SUPERSEDED_FILES_SQL,
    "late_uploads": routing.LATE_UPLOADS_SQL,
    "dedupe_requests": requests.DEDUPE_REQUESTS_SQL,
    "stale_results": requests.STALE_RESULTS_SQL,
    "request_backlog": requests.REQUEST_BACKLOG_SQL,
}


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def _rows(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("intake_files", "sheet_rows", "audit_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_query_matches_sql(spark, name, sf):
    folder = os.path.join(data_dir(), sf)
    got = _rows(getattr(jobs, name)(spark, folder).collect())
    want = _rows(duck(folder, CASES[name]))
    assert got == want
