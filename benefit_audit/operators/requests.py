"""The audit request feed: deduplication, staleness and backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..catalog import BUILT_IN_SUPPLIERS, DEFAULT_TOLERANCE
from ..functions.periods import utc_date
from ..schemas import TOLERANCE
from . import routing

REQUEST_COLUMNS = [
    "request_id",
    "run_id",
    "requested_at",
    "requested_by",
    "tolerance_used",
    "report_date_used",
    "export_results",
]


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (repeated deliveries are identical copies)."""
    return (
        requests.dropDuplicates(["request_id"])
        .select(
            "request_id",
            "run_id",
            "requested_at",
            "requested_by",
            F.coalesce(F.col("tolerance"), F.lit(DEFAULT_TOLERANCE)).cast(TOLERANCE).alias("tolerance_used"),
            F.coalesce(F.col("report_date"), utc_date(F.col("requested_at"))).alias("report_date_used"),
            "export_results",
        )
    )


def latest_request(requests: DataFrame) -> DataFrame:
    """Per run_id, its latest request: greatest requested_at, then request_id."""
    return (
        requests.groupBy("run_id")
        .agg(F.max_by(F.struct(*REQUEST_COLUMNS), F.struct("requested_at", "request_id")).alias("r"))
        .select("r.*")
    )


def stale_results(requests: DataFrame, routed: DataFrame) -> DataFrame:
    """Cycles whose last request predates some routed file."""
    last = requests.groupBy("run_id").agg(F.max("requested_at").alias("last_requested_at"))
    files = routed.where(F.col("slot").isNotNull()).join(last, "run_id")
    return (
        files.groupBy("run_id", "last_requested_at")
        .agg(
            F.max("arrived_at").alias("last_arrival"),
            F.count_if(F.col("arrived_at") > F.col("last_requested_at")).alias("files_after"),
        )
        .where(F.col("last_arrival") > F.col("last_requested_at"))
        .select("run_id", "last_requested_at", "last_arrival", "files_after")
    )


def request_backlog(requests: DataFrame, routed: DataFrame, suppliers=BUILT_IN_SUPPLIERS) -> DataFrame:
    """Requests whose cycle lacked a ledger or any invoice when requested."""
    winners = routing.winners_as_of(routed, requests.select("request_id", "run_id", "requested_at"), suppliers)
    at_request = routing.readiness_of_winners(winners, ["request_id"], suppliers).drop("ready")
    later = routing.cycle_readiness(routed, suppliers=suppliers).select(
        "run_id", F.col("ready").alias("ready_later")
    )
    return (
        requests.select("request_id", "run_id", "requested_at")
        .join(at_request, "request_id", "left")
        .join(later, "run_id", "left")
        .select(
            "request_id",
            "run_id",
            "requested_at",
            F.coalesce("has_ledger", F.lit(False)).alias("has_ledger"),
            F.coalesce("invoice_slots", F.lit(0)).cast("int").alias("invoice_slots"),
            F.coalesce("ready_later", F.lit(False)).alias("ready_later"),
        )
        .where(~F.col("has_ledger") | (F.col("invoice_slots") < 1))
    )


# SQL statements of the request reports over ``audit_requests`` and
# ``intake_files``, used to check the DataFrame plans against another engine.
DEDUPE_REQUESTS_SQL = """
SELECT DISTINCT request_id, run_id, requested_at, requested_by,
       CAST(coalesce(tolerance, 0.05) AS DECIMAL(6,4)) AS tolerance_used,
       coalesce(report_date, CAST(timezone('UTC', requested_at) AS DATE)) AS report_date_used,
       export_results
FROM audit_requests
"""

STALE_RESULTS_SQL = f"""
WITH routed AS ({routing.ROUTED_SQL}),
last AS (SELECT run_id, max(requested_at) AS last_requested_at FROM audit_requests GROUP BY run_id)
SELECT r.run_id, l.last_requested_at, max(r.arrived_at) AS last_arrival,
       CAST(sum(CASE WHEN r.arrived_at > l.last_requested_at THEN 1 ELSE 0 END) AS BIGINT) AS files_after
FROM routed AS r JOIN last AS l ON r.run_id = l.run_id
WHERE r.slot IS NOT NULL
GROUP BY r.run_id, l.last_requested_at
HAVING max(r.arrived_at) > l.last_requested_at
"""

REQUEST_BACKLOG_SQL = f"""
WITH routed AS ({routing.ROUTED_SQL}),
reqs AS (SELECT DISTINCT request_id, run_id, requested_at FROM audit_requests),
seen AS (
    SELECT q.request_id,
           coalesce(max(CASE WHEN f.slot = 'ledger' THEN 1 ELSE 0 END) = 1, false) AS has_ledger,
           CAST(count(DISTINCT CASE WHEN f.slot <> 'ledger' THEN f.slot END) AS INTEGER) AS invoice_slots
    FROM reqs AS q JOIN routed AS f ON f.run_id = q.run_id AND f.arrived_at <= q.requested_at
    GROUP BY q.request_id
),
later AS (
    SELECT run_id,
           max(CASE WHEN slot = 'ledger' THEN 1 ELSE 0 END) = 1
           AND count(DISTINCT CASE WHEN slot <> 'ledger' THEN slot END) >= 1 AS ready_later
    FROM routed GROUP BY run_id
)
SELECT q.request_id, q.run_id, q.requested_at,
       coalesce(s.has_ledger, false) AS has_ledger,
       coalesce(s.invoice_slots, 0) AS invoice_slots,
       coalesce(l.ready_later, false) AS ready_later
FROM reqs AS q
LEFT JOIN seen AS s ON s.request_id = q.request_id
LEFT JOIN later AS l ON l.run_id = q.run_id
WHERE NOT coalesce(s.has_ledger, false) OR coalesce(s.invoice_slots, 0) < 1
"""


def late_file_alerts(files: DataFrame, requests: DataFrame) -> DataFrame:
    """Routed files that arrived after at least one request of their cycle.

    ``files``: ``file_id, run_id, slot, arrived_at``; ``requests``: distinct
    ``request_id, run_id, requested_at``. One timeline per cycle, files before
    requests at equal times (a request counts only if strictly earlier), with a
    running count and latest time of the requests seen so far.
    """
    events = files.select(
        "file_id", "run_id", "slot", F.col("arrived_at").alias("_t"), F.lit(0).alias("_order"),
        F.lit(None).cast("timestamp").alias("_req"),
    ).unionByName(
        requests.select(
            F.lit(None).cast("bigint").alias("file_id"), "run_id", F.lit(None).cast("string").alias("slot"),
            F.col("requested_at").alias("_t"), F.lit(1).alias("_order"), F.col("requested_at").alias("_req"),
        )
    )
    timeline = (
        Window.partitionBy("run_id").orderBy("_t", "_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events.withColumn("requests_before", F.count("_req").over(timeline))
        .withColumn("last_request_before", F.max("_req").over(timeline))
        .where((F.col("_order") == 0) & (F.col("requests_before") > 0))
        .select(
            "file_id", "run_id", "slot", F.col("_t").alias("arrived_at"), "requests_before", "last_request_before"
        )
    )
