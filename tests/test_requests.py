"""Request processing: per-request snapshots, and resuming after a stop."""

import os
import uuid
from collections import Counter

from pyspark.sql import functions as F

from benefit_audit.plans import jobs
from benefit_audit.plans.requests import RequestProcessor
from benefit_audit.sources import storage

from .conftest import data_dir


class CountingProcessor(RequestProcessor):
    def __init__(self, *args, **kwargs):
        super().__init__(*args, **kwargs)
        self.ran = []

    def run_batch(self, batch, requests):
        self.ran += [r.request_id for r in requests.select("request_id").collect()]
        super().run_batch(batch, requests)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_stopped_and_resumed_run_equals_one_run(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    ws = jobs.Workspace(spark, folder)
    base = storage.job_dir(spark, "test-resume", uuid.uuid4().hex)
    whole = RequestProcessor(spark, ws.requests, ws.routed, ws.grids, f"{base}/whole", batches=3).run()

    # The feed is still growing when the first run stops.
    early = ws.requests.where(F.pmod(F.xxhash64("run_id"), F.lit(2)) == 0)
    first = CountingProcessor(spark, early, ws.routed, ws.grids, f"{base}/split", batches=3)
    assert first.run(stop_after=1) is None
    assert first.ran

    # A stop in the middle of the next batch: its results were written, nothing else.
    partial = first.results().withColumn("batch", F.lit(1))
    storage.overwrite_partitions(partial, f"{base}/split/results", ["batch"])

    second = CountingProcessor(spark, ws.requests, ws.routed, ws.grids, f"{base}/split", batches=3)
    resumed = second.run()
    assert sorted(first.ran + second.ran) == sorted(r.request_id for r in ws.requests.collect())
    assert rows(resumed) == rows(whole)
    assert rows(second.results()) == rows(RequestProcessor(spark, ws.requests, ws.routed, ws.grids, f"{base}/whole", batches=3).results())
    assert resumed.select("request_id").distinct().count() == resumed.count() == ws.requests.count()


def test_each_request_sees_only_files_that_had_arrived(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    outcomes = {r.request_id: r for r in jobs.process_audit_requests(spark, folder).collect()}
    reqs = jobs.dedupe_requests(spark, folder).collect()
    assert set(outcomes) == {r.request_id for r in reqs}
    backlog = {r.request_id for r in jobs.request_backlog(spark, folder).collect()}
    for rid, o in outcomes.items():
        assert o.ready == (rid not in backlog)
        if not o.ready:
            assert (o.suppliers_ok, o.suppliers_failed, o.result_rows, o.divergent_rows) == (0, 0, 0, 0)
