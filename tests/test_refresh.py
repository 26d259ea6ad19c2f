"""Incremental refresh: only changed cycles are recomputed, and the store ends equal to a full run."""

import os
import uuid
from collections import Counter

from pyspark.sql import functions as F

from benefit_audit.plans import jobs
from benefit_audit.plans.refresh import CycleStore
from benefit_audit.sources import storage, tables
from benefit_audit.sources.grids import Grids

from .conftest import data_dir


def rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_refresh_replaces_only_changed_cycles(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    intake = tables.read_intake(spark, folder)
    cutoff = intake.select(F.percentile_approx("arrived_at", 0.5).alias("t")).first().t
    earlier = intake.where(F.col("arrived_at") <= F.lit(cutoff))
    grids = Grids.from_folder(spark, folder)
    store = CycleStore(spark, storage.job_dir(spark, "test-refresh", uuid.uuid4().hex))
    store.refresh(earlier, grids)
    first = rows(store.results(), ["run_id", "employee_id", "status"])

    changed = {r.run_id for r in store.refresh(intake, grids).collect()}
    later_runs = {r.run_id for r in intake.where(F.col("arrived_at") > F.lit(cutoff)).select("run_id").distinct().collect()}
    assert changed == later_runs

    want = jobs.reconcile_cycles(spark, folder)
    assert rows(store.results(), want.columns) == rows(want, want.columns)
    errors = jobs.cycle_error_report(spark, folder)
    assert rows(store.errors(), errors.columns) == rows(errors, errors.columns)
    # Cycles without new files keep the rows of the first generation.
    kept = Counter({k: v for k, v in first.items() if k[0] not in changed})
    assert kept == Counter({k: v for k, v in rows(store.results(), ["run_id", "employee_id", "status"]).items() if k[0] not in changed})

    # Nothing changed: a third refresh recomputes nothing.
    assert store.refresh(intake, grids).count() == 0
