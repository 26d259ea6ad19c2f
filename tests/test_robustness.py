"""Odd inputs and settings: damaged uploads, keys out of range, replaced files, other time zones."""

import datetime
import os
import zipfile
from io import BytesIO

import pytest
from pyspark.sql import functions as F

from benefit_audit.functions import cells, periods
from benefit_audit.operators import reports, requests, trends
from benefit_audit.sources import storage
from benefit_audit.sources.workbooks import decode_contents, decode_status


@pytest.fixture
def elsewhere(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_dates_are_utc_in_any_session_zone(elsewhere):
    late = elsewhere.sql(
        "select 1L as request_id, 'a_122026' as run_id, timestamp'2026-05-01T01:30:00Z' as requested_at, 'x' as requested_by,"
        " cast(null as decimal(6,4)) as tolerance, cast(null as date) as report_date, true as export_results"
    )
    assert requests.dedupe_requests(late).first().report_date_used == datetime.date(2026, 5, 1)
    end = late.select(F.unix_seconds(periods.month_end(F.col("run_id"))).alias("s")).first().s
    assert end == datetime.datetime(2027, 1, 1, tzinfo=datetime.UTC).timestamp()


def test_damaged_workbooks_are_reported_and_stop_nothing(spark):
    # Deliberately corrupted archives, made up for this test.
    out = BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", "<workbook>" + "x" * 5000)
    whole = out.getvalue()
    broken = [whole, whole[:40] + b"\xff" * 20 + whole[60:], whole[:50], b"not a workbook", b""]
    files = spark.createDataFrame([(i, "a_012026", c) for i, c in enumerate(broken)], "file_id long, run_id string, content binary")
    status = decode_status(decode_contents(files)).collect()
    assert len(status) == len(broken) and not any(s.readable for s in status)


def test_keys_beyond_their_range_are_no_keys(spark):
    cell = spark.createDataFrame([(("number", None, n),) for n in (1e20, 7.9, 0.0)], "c struct<kind: string, text: string, num: double>")
    got = cell.select(cells.to_key(F.col("c")).alias("k"), cells.is_numeric_nonzero(F.col("c")).alias("ok")).collect()
    assert [(r.k, r.ok) for r in got] == [(None, False), (7, True), (0, False)]


def test_a_replaced_file_or_another_rule_names_another_snapshot(spark, tmp_path):
    part = tmp_path / "t.parquet" / "day=1" / "a.parquet"
    part.parent.mkdir(parents=True)
    part.write_bytes(b"1234")
    os.utime(part, (1000, 1000))
    table = str(tmp_path / "t.parquet")
    first = storage.snapshot_key(spark, table)
    assert storage.snapshot_key(spark, table) == first != storage.snapshot_key(spark, table, rules="other suppliers")
    part.write_bytes(b"5678")
    os.utime(part, (2000, 2000))
    assert storage.snapshot_key(spark, table) != first


def test_sample_does_not_depend_on_partitions(spark):
    rows = spark.range(4000).select(
        F.lit("a_012026").alias("run_id"), F.lit("s").alias("supplier_id"), (F.col("id") % 1500).alias("employee_id"),
        F.lit("n").alias("employee_name"), *[F.lit(0).cast("decimal(24,8)").alias(c) for c in ("expected_deduction", "billed_deduction", "difference")],
        F.lit("OK").alias("status"),
    )
    draws = [sorted(map(tuple, reports.spot_check_sample(rows.repartition(n), 0.05).collect())) for n in (1, 7)]
    assert draws[0] == draws[1] and 100 < len(draws[0]) < 300


def test_distinct_employees_are_exact_while_few(spark):
    few = spark.range(3000).select(F.lit("s").alias("supplier_id"), F.lit("a_012026").alias("run_id"), (F.col("id") % 997).alias("employee_id"))
    assert trends.approx_distinct_employees(few).first().employees_estimate == 997
