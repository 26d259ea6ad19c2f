"""Streaming jobs end equal to their batch versions, across a restart and repeated deliveries."""

import os
import uuid
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from benefit_audit.operators import requests, routing
from benefit_audit.plans import jobs
from benefit_audit.sources import storage, tables
from benefit_audit.sources.grids import read_decoded, write_decoded
from benefit_audit.streaming import jobs as streams

from . import xlsx_writer
from .conftest import data_dir


def rows(df, cols=None):
    df = df.select(*cols) if cols else df
    return Counter(tuple(r) for r in df.collect())


def feed_in_two_parts(spark, folder, name, key, source):
    """Deliver a table in two rounds; the second round repeats a few rows of the first."""
    df = tables.read_table(spark, folder, name)
    part = F.pmod(F.xxhash64(key), F.lit(4))
    df.where(part < 2).repartition(2).write.mode("append").parquet(source)
    yield
    df.where(part >= 2).repartition(2).write.mode("append").parquet(source)
    df.where(part == 0).limit(3).write.mode("append").parquet(source)
    yield


def test_routing_and_reconcile_survive_restart(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    root = storage.job_dir(spark, "test-streams", uuid.uuid4().hex)
    source = f"{root}/feed"
    rounds = feed_in_two_parts(spark, folder, "intake_files", "file_id", source)
    next(rounds)
    streams.stream_intake_routing(spark, source, f"{root}/routing", files_per_trigger=1)
    streams.stream_reconcile_on_arrival(spark, source, folder, f"{root}/arrival", files_per_trigger=1)
    next(rounds)
    # Same output folders: each query resumes from its checkpoint.
    slots = streams.stream_intake_routing(spark, source, f"{root}/routing", files_per_trigger=1)
    results, errors = streams.stream_reconcile_on_arrival(spark, source, folder, f"{root}/arrival", files_per_trigger=1)
    want_slots = jobs.latest_file_per_slot(spark, folder)
    assert rows(slots, want_slots.columns) == rows(want_slots)
    want_results = jobs.reconcile_cycles(spark, folder)
    assert rows(results, want_results.columns) == rows(want_results)
    want_errors = jobs.cycle_error_report(spark, folder)
    assert rows(errors, want_errors.columns) == rows(want_errors)


def test_history_of_other_cycles_is_not_read(spark, tmp_path):
    book = xlsx_writer.workbook({"unimed": {1: {1: "x"}}})
    cycles = [f"org{n}_012026" for n in range(4)]
    rows = spark.createDataFrame([(n, run, book) for n, run in enumerate(cycles)], "file_id bigint, run_id string, content binary")
    write_decoded(rows, str(tmp_path), 0, streams.cycle_bucket())
    numbers = {r.run_id: r.bucket for r in rows.select("run_id", streams.cycle_bucket().alias("bucket")).collect()}
    wanted = numbers[cycles[0]]
    found = read_decoded(spark, str(tmp_path), F.col("bucket") == wanted)
    assert {r.run_id for r in found.collect()} == {run for run, bucket in numbers.items() if bucket == wanted}
    (scan,) = [line for line in found._jdf.queryExecution().toString().splitlines() if "PartitionFilters" in line and "bucket" in line][-1:]
    assert "bucket#" in scan.split("PartitionFilters")[1]


def test_routing_writes_only_the_cycles_that_a_batch_touches(spark):
    root = storage.job_dir(spark, "test-streams", uuid.uuid4().hex)
    feed = lambda rows: spark.createDataFrame(
        [(n, run, f"{run}/{name}", name, datetime(2026, 1, day), None) for n, run, name, day in rows], streams.INTAKE_SCHEMA
    ).coalesce(1).write.mode("append").parquet(f"{root}/feed")
    run = lambda: (
        streams.stream_intake_routing(spark, f"{root}/feed", f"{root}/routing"),
        streams.stream_cycle_readiness(spark, f"{root}/feed", f"{root}/readiness"),
    )
    first = [(n, f"org{n}_012026", "unimed.xlsx", 5) for n in range(20)]
    late = [(50, "org3_012026", "unimed old.xlsx", 2), (3, "org3_012026", "unimed.xlsx", 5), (51, "org3_012026", "notes.txt", 9)]
    feed(first)
    run()
    feed(late)
    slots, ready = run()
    once = spark.createDataFrame(sorted(set(first + late)), "file_id bigint, run_id string, file_name string, day int").select(
        "file_id", "run_id", F.concat_ws("/", "run_id", "file_name").alias("path"), "file_name",
        F.make_timestamp(F.lit(2026), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0)).alias("arrived_at"),
    )
    routed = routing.route_files(once)
    assert rows(slots) == rows(routing.latest_file_per_slot(routed), slots.columns)
    assert rows(ready) == rows(routing.cycle_readiness(routed), ready.columns)
    for name in ("routing/slots", "readiness/readiness"):
        written = spark.read.parquet(f"{root}/{name}/rows/batch=1")
        assert {r.run_id for r in written.collect()} == {"org3_012026"}


def test_late_file_alerts_and_requests_count_repeated_deliveries_once(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    root = storage.job_dir(spark, "test-streams", uuid.uuid4().hex)
    files = tables.read_table(spark, folder, "intake_files")
    asked = tables.read_requests(spark, folder)
    few = asked.where(F.pmod(F.xxhash64("run_id"), F.lit(4)) == 0)
    for _ in range(2):  # everything is delivered twice
        files.coalesce(1).write.mode("append").parquet(f"{root}/files")
        asked.coalesce(1).write.mode("append").parquet(f"{root}/requests")
        few.coalesce(1).write.mode("append").parquet(f"{root}/few")
        alerts = streams.stream_late_file_alerts(spark, f"{root}/files", f"{root}/requests", f"{root}/alerts")
        outcomes = streams.stream_request_processing(spark, f"{root}/few", folder, f"{root}/outcomes")
    routed = routing.route_files(tables.read_intake(spark, folder)).where("slot is not null")
    moments = asked.select("request_id", "run_id", "requested_at").distinct()
    want = requests.late_file_alerts(routed.select("file_id", "run_id", "slot", "arrived_at"), moments)
    assert rows(alerts) == rows(want, alerts.columns)
    assert Counter(r.request_id for r in outcomes.collect()) == Counter({r.request_id: 1 for r in few.select("request_id").distinct().collect()})
