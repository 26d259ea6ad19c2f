"""Running audit requests: each against the files its cycle had when it was made.

A request is a scope of its own (``request_id, run_id, tolerance_used``), so
every request of every cycle is reconciled in one plan, with its own
tolerance, while per-file work is shared between requests that see the same
files.

``RequestProcessor`` runs the feed in batches and records the requests of each
finished batch, so a job stopped at any point and started again finishes with
exactly the outputs of one uninterrupted run, without recomputing finished
requests.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import BUILT_IN_SUPPLIERS, STATUS_OK
from ..operators import routing
from ..schemas import ERROR_SCHEMA, RESULT_COLUMNS, RESULT_SCHEMA
from ..sources import storage
from ..sources.grids import Grids
from ..sources.storage import Stager
from ..streaming.tables import _versions
from .audit import FileAudit, ScopedAudit

REQUEST_KEYS = ["request_id", "run_id", "tolerance_used"]
OUTCOME_COLUMNS = [
    "request_id",
    "run_id",
    "ready",
    "suppliers_ok",
    "suppliers_failed",
    "result_rows",
    "divergent_rows",
]


OUTCOME_SCHEMA = (
    "request_id bigint, run_id string, ready boolean, suppliers_ok int, suppliers_failed int, "
    "result_rows bigint, divergent_rows bigint, batch int"
)
REQUEST_RESULT_SCHEMA = f"request_id bigint, {RESULT_SCHEMA}, batch int"
REQUEST_ERROR_SCHEMA = f"request_id bigint, {ERROR_SCHEMA}, batch int"


class RequestAudit(ScopedAudit):
    """Results and errors per request, over the files that arrived by ``requested_at``."""

    def __init__(
        self,
        requests: DataFrame,
        routed: DataFrame,
        grids: Grids,
        stage: Stager,
        suppliers=BUILT_IN_SUPPLIERS,
        files: FileAudit | None = None,
        one_per_cycle: bool = False,
    ):
        """``files`` may be per-file work already staged for a superset of the
        files these requests can pick; otherwise it is computed for exactly those.
        ``one_per_cycle`` tells that no cycle has two of these requests."""
        self.requests = requests
        moments = requests.select("request_id", "run_id", "requested_at")
        winners = stage(
            routing.winners_as_of(routed, moments, suppliers).join(
                requests.select("request_id", "tolerance_used"), "request_id"
            ),
            "request_winners",
        )
        if files is None:
            interest = routed.join(winners.select("file_id").distinct(), "file_id", "left_semi")
            files = FileAudit(interest, grids, stage, suppliers)
        super().__init__(files, None, REQUEST_KEYS, "tolerance_used", stage=stage, own_files=one_per_cycle)
        self.__dict__["winners"] = winners
        self.__dict__["readiness"] = routing.readiness_of_winners(winners, REQUEST_KEYS, suppliers)

    @cached_property
    def request_results(self) -> DataFrame:
        return self.results.select("request_id", *RESULT_COLUMNS)

    @cached_property
    def request_errors(self) -> DataFrame:
        return self.errors.select("request_id", "run_id", "supplier_id", "stage", "code")

    def outcomes(self, results: DataFrame | None = None, errors: DataFrame | None = None) -> DataFrame:
        """One line per request: readiness, suppliers reconciled or failed, row counts."""
        results = results if results is not None else self.request_results
        errors = errors if errors is not None else self.request_errors
        ready = self.readiness.select("request_id", "ready")
        r = results.groupBy("request_id").agg(
            F.count_distinct("supplier_id").cast("int").alias("suppliers_ok"),
            F.count(F.lit(1)).alias("result_rows"),
            F.count_if(F.col("status") != STATUS_OK).alias("divergent_rows"),
        )
        e = (
            errors.where(F.col("supplier_id").isNotNull())
            .groupBy("request_id")
            .agg(F.count(F.lit(1)).cast("int").alias("suppliers_failed"))
        )
        return (
            self.requests.select("request_id", "run_id")
            .join(ready, "request_id", "left")
            .join(r, "request_id", "left")
            .join(e, "request_id", "left")
            .select(
                "request_id",
                "run_id",
                F.coalesce("ready", F.lit(False)).alias("ready"),
                F.coalesce("suppliers_ok", F.lit(0)).cast("int").alias("suppliers_ok"),
                F.coalesce("suppliers_failed", F.lit(0)).cast("int").alias("suppliers_failed"),
                F.coalesce("result_rows", F.lit(0)).alias("result_rows"),
                F.coalesce("divergent_rows", F.lit(0)).alias("divergent_rows"),
            )
        )


class RequestProcessor:
    """Processes each deduplicated request once, in batches, however often it is stopped and started.

    Layout under ``out_dir``: ``results``, ``errors`` and ``outcomes`` tables
    partitioned by ``batch``, and ``done/batch=k`` written only after batch
    ``k``'s three tables are complete. A run takes the requests without a finished
    outcome, deals them into new batches and never uses a batch number again, so
    what an interrupted batch left behind is ignored and a growing feed adds
    only its new requests.
    """

    def __init__(
        self,
        spark: SparkSession,
        requests: DataFrame,
        routed: DataFrame,
        grids: Grids,
        out_dir: str,
        batches: int = 4,
        suppliers=BUILT_IN_SUPPLIERS,
        files: FileAudit | None = None,
    ):
        self.spark = spark
        self.files = files
        self.requests = requests
        self.routed = routed
        self.grids = grids
        self.out_dir = out_dir
        self.batches = batches
        self.suppliers = suppliers

    def _path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def completed(self) -> list[int]:
        """Batches whose outputs are complete."""
        return _versions(self.spark, self._path("done"), "batch=")

    def _pending(self) -> DataFrame:
        """Requests without a finished outcome, each with a new batch number."""
        tables = ("results", "errors", "outcomes", "done")
        used = [b for t in tables for b in _versions(self.spark, self._path(t), "batch=", complete=False)]
        dealt = F.pmod(F.xxhash64("request_id"), F.lit(self.batches)).cast("int") + F.lit(max(used, default=-1) + 1)
        done = self.outcomes().select("request_id")
        return self.requests.join(done, "request_id", "left_anti").withColumn("batch", dealt)

    def _done(self, batch: int) -> str:
        return f"{self._path('done')}/batch={batch}"

    def run_batch(self, batch: int, requests: DataFrame) -> None:
        stage = Stager(self.spark, f"{self.out_dir}/_stage/batch={batch}")
        reqs = stage(requests, "requests")
        audit = RequestAudit(reqs, self.routed, self.grids, stage, self.suppliers, self.files)
        tag = F.lit(batch).alias("batch")
        results = audit.request_results
        errors = audit.request_errors
        # A batch is one folder, so its many rows are written where they were matched.
        storage.write_table(results, f"{self._path('results')}/batch={batch}")
        storage.overwrite_partitions(errors.select("*", tag), self._path("errors"), ["batch"])
        written_r = self._read("results", results.select("*", tag).schema).where(F.col("batch") == batch)
        written_e = self._read("errors", errors.select("*", tag).schema).where(F.col("batch") == batch)
        outcomes = audit.outcomes(written_r.drop("batch"), written_e.drop("batch"))
        storage.overwrite_partitions(outcomes.select("*", tag), self._path("outcomes"), ["batch"])
        marker = self.spark.createDataFrame([(batch,)], "batch int")
        storage.write_table(marker, self._done(batch))

    def run(self, stop_after: int | None = None) -> DataFrame | None:
        """Process every request that has no finished outcome yet, in at most ``stop_after`` batches.

        Returns the outcomes of all requests, or None when stopped early.
        """
        stage = Stager(self.spark, f"{self.out_dir}/_stage/{uuid.uuid4().hex}")
        pending = stage(self._pending(), "pending")
        todo = sorted(r.batch for r in pending.select("batch").distinct().collect())  # at most ``batches``
        for batch in todo[:stop_after]:
            self.run_batch(batch, pending.where(F.col("batch") == batch).drop("batch"))
        if stop_after is not None and stop_after < len(todo):
            return None
        return self.outcomes().join(self.requests.select("request_id"), "request_id", "left_semi").select(*OUTCOME_COLUMNS)

    def _read(self, name: str, schema) -> DataFrame:
        """Read a batch-partitioned table; a table no batch has rows for reads as empty."""
        path = self._path(name)
        if not storage.exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _finished(self, name: str, schema) -> DataFrame:
        done = sorted(self.completed())
        return self._read(name, schema).where(F.col("batch").isin(*done)).drop("batch")

    def outcomes(self) -> DataFrame:
        return self._finished("outcomes", OUTCOME_SCHEMA).select(*OUTCOME_COLUMNS)

    def results(self) -> DataFrame:
        return self._finished("results", REQUEST_RESULT_SCHEMA)

    def errors(self) -> DataFrame:
        return self._finished("errors", REQUEST_ERROR_SCHEMA)
