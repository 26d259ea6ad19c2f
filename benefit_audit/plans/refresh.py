"""Incremental refresh of stored audit results: recompute only changed cycles.

The store keeps three per-cycle logs (results, errors, and the files each
cycle was computed from). A refresh compares the current intake with the
recorded files, recomputes every cycle that gained or lost a file or is no longer
ready, and records the recomputed cycles - with whatever rows they now have,
possibly none - as a new generation that replaces their older rows. Untouched
cycles keep their rows; nothing is rewritten for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..catalog import BUILT_IN_SUPPLIERS
from ..operators import routing
from ..schemas import ERROR_SCHEMA, RESULT_SCHEMA
from ..sources.grids import Grids
from ..sources.storage import Stager
from ..streaming.tables import CycleLog, _versions
from .audit import CycleAudit

FILES_SCHEMA = "run_id string, file_id bigint"


class CycleStore:
    def __init__(self, spark: SparkSession, root: str, suppliers=BUILT_IN_SUPPLIERS):
        self.spark = spark
        self.root = root
        self.suppliers = suppliers
        self._results = CycleLog(spark, f"{root}/results", RESULT_SCHEMA)
        self._errors = CycleLog(spark, f"{root}/errors", ERROR_SCHEMA)
        self._files = CycleLog(spark, f"{root}/files", FILES_SCHEMA)

    def results(self) -> DataFrame:
        return self._results.current()

    def errors(self) -> DataFrame:
        return self._errors.current()

    def computed_from(self) -> DataFrame:
        """``run_id, file_id`` of the files each stored cycle was computed from."""
        return self._files.current()

    def changed_cycles(self, routed: DataFrame) -> DataFrame:
        """Cycles that gained or lost a file since they were stored, or have stored rows but are no longer ready."""
        stored = self.computed_from()
        new_file = routed.select("run_id", "file_id").join(stored, ["run_id", "file_id"], "left_anti").select("run_id")
        lost_file = stored.join(routed.select("run_id", "file_id"), ["run_id", "file_id"], "left_anti").select("run_id")
        ready = routing.cycle_readiness(routed, suppliers=self.suppliers).where("ready").select("run_id")
        with_rows = self.results().select("run_id").unionByName(self.errors().select("run_id")).distinct()
        not_ready = with_rows.join(ready, "run_id", "left_anti")
        return new_file.unionByName(lost_file).unionByName(not_ready).distinct()

    def refresh(self, intake: DataFrame, grids: Grids) -> DataFrame:
        """Bring the store up to date with ``intake``; returns the recomputed cycles."""
        generation = max(_versions(self.spark, f"{self.root}/files/manifest", "batch=") or [-1]) + 1
        stage = Stager(self.spark, f"{self.root}/_stage/gen={generation}")
        routed = stage(routing.route_files(intake, self.suppliers), "intake_routed")
        changed = stage(self.changed_cycles(routed), "changed")
        scoped = routed.join(changed, "run_id", "left_semi")
        audit = CycleAudit(scoped, grids, stage, self.suppliers)
        self._results.write(audit.results, changed, generation)
        self._errors.write(audit.errors, changed, generation)
        # Written last: a cycle counts as stored from these files only once its rows are.
        self._files.write(scoped.select("run_id", "file_id"), changed, generation)
        return changed
