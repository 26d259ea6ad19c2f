"""Structured Streaming versions of intake, readiness, requests and running the audit again.

Sources are folders of Parquet files that grow as uploads and requests
arrive (any order, any batch sizes; the same file or request may be delivered
more than once). Every query checkpoints its progress under ``out_dir``, so a
restart resumes from the last committed micro-batch; outputs are written per
micro-batch id, so a replayed batch rewrites exactly what it wrote before.

* Repeated deliveries are recognised by stored history (``tables.History``), not by
  streaming state, which would grow for ever.
* Routing and readiness recompute the cycles a micro-batch touched and replace their rows.
* Request processing reconciles each micro-batch's new requests with the batch planner.
* Running the audit again decodes arriving workbooks, then recomputes every cycle a
  micro-batch touched from all of that cycle's files seen so far.
* Late-file alerts read both feeds as one tagged stream, so an alert does not
  depend on which feed delivers first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import BUILT_IN_SUPPLIERS
from ..operators import requests as request_ops
from ..operators import routing
from ..schemas import ERROR_SCHEMA, RESULT_SCHEMA
from ..sources import storage, tables
from ..sources.grids import Grids, read_decoded, write_decoded
from ..sources.storage import Stager
from ..plans.audit import CycleAudit
from ..plans.requests import OUTCOME_COLUMNS, RequestAudit
from .tables import CycleLog, History, _versions, cycle_bucket

INTAKE_SCHEMA = (
    "file_id bigint, run_id string, path string, file_name string, arrived_at timestamp, content binary"
)
REQUEST_SCHEMA = (
    "request_id bigint, run_id string, requested_at timestamp, requested_by string, "
    "tolerance decimal(6,4), report_date date, export_results boolean"
)
SLOT_SCHEMA = (
    "run_id string, slot string, file_id bigint, file_name string, arrived_at timestamp, candidates bigint"
)
READINESS_SCHEMA = "run_id string, invoice_slots int, has_ledger boolean, unrecognized bigint, ready boolean"
OUTCOME_SCHEMA = (
    "request_id bigint, run_id string, ready boolean, suppliers_ok int, suppliers_failed int, "
    "result_rows bigint, divergent_rows bigint"
)
SEEN_SCHEMA = "file_id bigint, run_id string, path string, file_name string, arrived_at timestamp"
EVENT_SCHEMA = (
    "kind string, run_id string, file_id bigint, slot string, arrived_at timestamp, "
    "request_id bigint, requested_at timestamp"
)
ALERT_SCHEMA = (
    "file_id bigint, run_id string, slot string, arrived_at timestamp, requests_before bigint, "
    "last_request_before timestamp"
)


def _source(spark: SparkSession, schema: str, folder: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _run(df: DataFrame, out_dir: str, mode: str, handler) -> None:
    """Process everything available now in micro-batches, checkpointed under ``out_dir``."""
    query = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _batches_up_to(spark: SparkSession, root: str, batch_id: int) -> list[str]:
    return [f"{root}/batch={b}" for b in _versions(spark, root, "batch=") if b <= batch_id]


def _by_cycle(spark: SparkSession, source: str, out_dir: str, name: str, schema: str, files_per_trigger: int | None, compute) -> DataFrame:
    """Keep ``compute`` of each cycle's files current in the table ``name`` as uploads stream in."""
    files = _source(spark, INTAKE_SCHEMA, source, files_per_trigger).select(*tables.INTAKE_META)
    history = History(spark, f"{out_dir}/seen", SEEN_SCHEMA, ["file_id"])
    log = CycleLog(spark, f"{out_dir}/{name}", schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = history.add(batch, batch_id)
        log.write(compute(seen.rows), seen.cycles, batch_id)

    _run(files, out_dir, "append", handle)
    return log.current()


def stream_intake_routing(
    spark: SparkSession, source: str, out_dir: str, files_per_trigger: int | None = None, suppliers=BUILT_IN_SUPPLIERS
) -> DataFrame:
    """Keep the winning file per (cycle, slot) current as uploads stream in."""
    winners = lambda files: routing.latest_file_per_slot(routing.route_files(files, suppliers))
    return _by_cycle(spark, source, out_dir, "slots", SLOT_SCHEMA, files_per_trigger, winners)


def stream_cycle_readiness(
    spark: SparkSession, source: str, out_dir: str, files_per_trigger: int | None = None, suppliers=BUILT_IN_SUPPLIERS
) -> DataFrame:
    """Keep each cycle's readiness current as uploads stream in."""
    readiness = lambda files: routing.cycle_readiness(routing.route_files(files, suppliers), suppliers=suppliers)
    return _by_cycle(spark, source, out_dir, "readiness", READINESS_SCHEMA, files_per_trigger, readiness)


def stream_request_processing(
    spark: SparkSession,
    source: str,
    folder: str,
    out_dir: str,
    files_per_trigger: int | None = None,
    suppliers=BUILT_IN_SUPPLIERS,
) -> DataFrame:
    """Process each delivered request exactly once, against the files it could see.

    Files come from the intake tables in ``folder``; each request is reconciled
    with its cycle's files that arrived by ``requested_at``.
    """
    reqs = _source(spark, REQUEST_SCHEMA, source, files_per_trigger)
    history = History(spark, f"{out_dir}/seen", "request_id bigint, run_id string", ["request_id"])
    routed = routing.route_files(tables.read_intake(spark, folder), suppliers)
    grids = Grids.from_folder(spark, folder)
    root = f"{out_dir}/outcomes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        stage = Stager(spark, f"{out_dir}/_stage/batch={batch_id}")
        known = history.add(batch, batch_id).known
        unseen = batch.dropDuplicates(["request_id"]).join(known, "request_id", "left_anti")
        new = stage(request_ops.dedupe_requests(unseen), "requests")
        audit = RequestAudit(new, routed, grids, stage, suppliers)
        storage.write_table(audit.request_results, f"{out_dir}/results/batch={batch_id}")
        storage.write_table(audit.request_errors, f"{out_dir}/errors/batch={batch_id}")
        storage.write_table(audit.outcomes().select(*OUTCOME_COLUMNS), f"{root}/batch={batch_id}")

    _run(reqs, out_dir, "append", handle)
    done = _batches_up_to(spark, root, 1 << 62)
    if not done:
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    return spark.read.schema(OUTCOME_SCHEMA).parquet(*done)


class ArrivalAudit:
    """Re-reconciles the cycles touched by each micro-batch of arriving files."""

    def __init__(self, spark: SparkSession, folder: str, out_dir: str, suppliers=BUILT_IN_SUPPLIERS):
        self.spark = spark
        self.out_dir = out_dir
        self.suppliers = suppliers
        self.sheet_rows = tables.read_sheet_rows(spark, folder)
        self.seen = History(spark, f"{out_dir}/seen", SEEN_SCHEMA, ["file_id"])
        self.results = CycleLog(spark, f"{out_dir}/results", RESULT_SCHEMA)
        self.errors = CycleLog(spark, f"{out_dir}/errors", ERROR_SCHEMA)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Audit the batch's cycles anew, from all of their files so far.

        Files seen and rows decoded are stored in buckets by cycle; only the buckets of the batch's cycles are read.
        """
        spark, out = self.spark, self.out_dir
        stage = Stager(spark, f"{out}/_stage/batch={batch_id}")
        batch = batch.persist()  # read for the history and for the workbooks
        seen = self.seen.add(batch, batch_id)
        touched = stage(seen.cycles, "touched")
        new = batch.where(F.col("content").isNotNull()).dropDuplicates(["file_id"]).join(seen.known, "file_id", "left_anti")
        write_decoded(new, f"{out}/decoded", batch_id, cycle_bucket())
        batch.unpersist()
        decoded = read_decoded(spark, f"{out}/decoded", (F.col("batch") <= batch_id) & F.col("bucket").isin(seen.buckets))
        routed = routing.route_files(seen.rows, self.suppliers)
        audit = CycleAudit(routed, Grids.from_parts(self.sheet_rows, decoded), stage, self.suppliers)
        self.results.write(audit.results, touched, batch_id)
        self.errors.write(audit.errors, touched, batch_id)


def stream_reconcile_on_arrival(
    spark: SparkSession,
    source: str,
    folder: str,
    out_dir: str,
    files_per_trigger: int | None = None,
    suppliers=BUILT_IN_SUPPLIERS,
) -> tuple[DataFrame, DataFrame]:
    """Results and errors kept equal to the monthly audit over the files seen so far.

    Stored grids come from ``sheet_rows`` in ``folder``; workbook bytes arriving
    in the stream are decoded in the micro-batch that brings them.
    """
    files = _source(spark, INTAKE_SCHEMA, source, files_per_trigger)
    audit = ArrivalAudit(spark, folder, out_dir, suppliers)
    _run(files, out_dir, "append", audit.handle)
    return audit.results.current(), audit.errors.current()


def stream_late_file_alerts(
    spark: SparkSession,
    intake_source: str,
    request_source: str,
    out_dir: str,
    files_per_trigger: int | None = None,
    suppliers=BUILT_IN_SUPPLIERS,
) -> DataFrame:
    """Routed files that arrived after a request of their cycle had been made."""
    files = (
        _source(spark, INTAKE_SCHEMA, intake_source, files_per_trigger)
        .select(
            F.lit("file").alias("kind"),
            "run_id",
            "file_id",
            routing.slot_expr(F.col("file_name"), suppliers).alias("slot"),
            "arrived_at",
            F.lit(None).cast("bigint").alias("request_id"),
            F.lit(None).cast("timestamp").alias("requested_at"),
        )
        .where(F.col("slot").isNotNull())
    )
    reqs = _source(spark, REQUEST_SCHEMA, request_source, files_per_trigger).select(
        F.lit("request").alias("kind"),
        "run_id",
        F.lit(None).cast("bigint").alias("file_id"),
        F.lit(None).cast("string").alias("slot"),
        F.lit(None).cast("timestamp").alias("arrived_at"),
        "request_id",
        "requested_at",
    )
    events = files.unionByName(reqs)
    history = History(spark, f"{out_dir}/events", EVENT_SCHEMA, ["kind", "file_id", "request_id"])
    alerts = CycleLog(spark, f"{out_dir}/alerts", ALERT_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = history.add(batch, batch_id)
        files = seen.rows.where("kind = 'file'")
        reqs = seen.rows.where("kind = 'request'").select("request_id", "run_id", "requested_at")
        alerts.write(request_ops.late_file_alerts(files, reqs), seen.cycles, batch_id)

    _run(events, out_dir, "append", handle)
    return alerts.current()
