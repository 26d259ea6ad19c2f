"""Routing uploaded files to slots, picking winners and readiness.

All of these read file metadata only; the workbook bytes are never touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..catalog import BUILT_IN_SUPPLIERS, LEDGER_KEYWORDS, LEDGER_SLOT
from ..functions.periods import month_end


def slot_expr(file_name: Column, suppliers=BUILT_IN_SUPPLIERS) -> Column:
    """Ledger if the lower-cased name holds every ledger word; else the first
    supplier, by priority, whose words all occur; else null."""
    n = F.lower(file_name)

    def has_all(words):
        cond = None
        for w in words:
            c = n.contains(w)
            cond = c if cond is None else cond & c
        return cond

    expr = F.when(has_all(LEDGER_KEYWORDS), F.lit(LEDGER_SLOT))
    for s in sorted(suppliers, key=lambda s: s.priority):
        expr = expr.when(has_all(s.keywords), F.lit(s.supplier_id))
    return expr


def route_files(intake: DataFrame, suppliers=BUILT_IN_SUPPLIERS) -> DataFrame:
    """Every file with its slot: ``ledger``, a supplier id, or null."""
    return intake.withColumn("slot", slot_expr(F.col("file_name"), suppliers))


def latest_file_per_slot(routed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One winning file per (keys, slot): greatest arrived_at, then greatest path.

    ``keys`` defaults to ``run_id``; request processing passes its own scope.
    """
    keys = keys or ["run_id"]
    return (
        routed.where(F.col("slot").isNotNull())
        .groupBy(*keys, "slot")
        .agg(
            F.max_by(
                F.struct("file_id", "file_name", "arrived_at"), F.struct("arrived_at", "path")
            ).alias("w"),
            F.count(F.lit(1)).alias("candidates"),
        )
        .select(*keys, "slot", "w.file_id", "w.file_name", "w.arrived_at", "candidates")
    )


def cycle_readiness(routed: DataFrame, keys: list[str] | None = None, suppliers=BUILT_IN_SUPPLIERS) -> DataFrame:
    """Per cycle: supplier slots present, ledger present, unrecognized files, ready."""
    keys = keys or ["run_id"]
    slot = F.col("slot")
    invoice_slots = sum(
        (F.max(F.when(slot == s.supplier_id, 1).otherwise(0)) for s in suppliers), F.lit(0)
    ).cast("int")
    return (
        routed.groupBy(*keys)
        .agg(
            invoice_slots.alias("invoice_slots"),
            F.coalesce(F.max(slot == LEDGER_SLOT), F.lit(False)).alias("has_ledger"),
            F.count_if(slot.isNull()).alias("unrecognized"),
        )
        .withColumn("ready", F.col("has_ledger") & (F.col("invoice_slots") >= 1))
    )


def unrecognized_files(routed: DataFrame) -> DataFrame:
    """Files no routing rule accepts."""
    return routed.where(F.col("slot").isNull()).select("file_id", "run_id", "file_name", "arrived_at")


def superseded_files(routed: DataFrame) -> DataFrame:
    """Uploads replaced by a later file of the same cycle and slot."""
    winners = latest_file_per_slot(routed).select(
        "run_id",
        "slot",
        F.col("file_id").alias("winner_file_id"),
        F.col("arrived_at").alias("winner_arrived_at"),
    )
    return (
        routed.where(F.col("slot").isNotNull())
        .join(winners, ["run_id", "slot"])
        .where(F.col("file_id") != F.col("winner_file_id"))
        .select(
            "file_id",
            "run_id",
            "slot",
            "file_name",
            "arrived_at",
            "winner_file_id",
            F.floor(
                (F.unix_micros("winner_arrived_at") - F.unix_micros("arrived_at")) / F.lit(1_000_000)
            )
            .cast("long")
            .alias("lag_seconds"),
        )
    )


def late_uploads(routed: DataFrame, grace_days: int = 10) -> DataFrame:
    """Files that arrived more than ``grace_days`` after their cycle's month closed."""
    end = month_end(F.col("run_id"))
    late_by = F.unix_micros("arrived_at") - F.unix_micros(end)
    return (
        routed.withColumn("_late_by", late_by)
        .where(F.col("_late_by") > F.lit(grace_days * 86_400_000_000))
        .select(
            "file_id",
            "run_id",
            "file_name",
            "slot",
            "arrived_at",
            F.floor(F.col("_late_by") / F.lit(86_400_000_000)).cast("int").alias("days_late"),
        )
    )


# SQL statements of the routing reports over the ``intake_files`` table, used
# to check the DataFrame plans against another engine.
ROUTED_SQL = """
SELECT file_id, run_id, path, file_name, arrived_at,
       CASE WHEN contains(lower(file_name), 'descontos') AND contains(lower(file_name), 'proventos') THEN 'ledger'
            WHEN contains(lower(file_name), 'bradesco') AND contains(lower(file_name), 'dental') THEN 'bradesco_dental'
            WHEN contains(lower(file_name), 'bradesco') AND contains(lower(file_name), 'saude') THEN 'bradesco_saude'
            WHEN contains(lower(file_name), 'unimed') THEN 'unimed'
       END AS slot
FROM intake_files
"""

ROUTE_FILES_SQL = f"SELECT file_id, run_id, file_name, slot FROM ({ROUTED_SQL}) AS routed"

UNRECOGNIZED_FILES_SQL = f"""
SELECT file_id, run_id, file_name, arrived_at FROM ({ROUTED_SQL}) AS routed WHERE slot IS NULL
"""

LATEST_FILE_PER_SLOT_SQL = f"""
SELECT run_id, slot, file_id, file_name, arrived_at, candidates
FROM (
    SELECT run_id, slot, file_id, file_name, arrived_at,
           row_number() OVER (PARTITION BY run_id, slot ORDER BY arrived_at DESC, path DESC) AS pick,
           CAST(count(*) OVER (PARTITION BY run_id, slot) AS BIGINT) AS candidates
    FROM ({ROUTED_SQL}) AS routed
    WHERE slot IS NOT NULL
) AS ranked
WHERE pick = 1
"""

CYCLE_READINESS_SQL = f"""
SELECT run_id, invoice_slots, has_ledger, unrecognized, has_ledger AND invoice_slots >= 1 AS ready
FROM (
    SELECT run_id,
           CAST(count(DISTINCT CASE WHEN slot <> 'ledger' THEN slot END) AS INTEGER) AS invoice_slots,
           coalesce(max(CASE WHEN slot = 'ledger' THEN 1 ELSE 0 END) = 1, false) AS has_ledger,
           CAST(sum(CASE WHEN slot IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unrecognized
    FROM ({ROUTED_SQL}) AS routed
    GROUP BY run_id
) AS per_cycle
"""

SUPERSEDED_FILES_SQL = f"""
WITH routed AS ({ROUTED_SQL}),
winners AS (
    SELECT run_id, slot, file_id AS winner_file_id, arrived_at AS winner_arrived_at
    FROM (
        SELECT run_id, slot, file_id, arrived_at,
               row_number() OVER (PARTITION BY run_id, slot ORDER BY arrived_at DESC, path DESC) AS pick
        FROM routed WHERE slot IS NOT NULL
    ) AS ranked
    WHERE pick = 1
)
SELECT r.file_id, r.run_id, r.slot, r.file_name, r.arrived_at, w.winner_file_id,
       CAST(floor((epoch_us(w.winner_arrived_at) - epoch_us(r.arrived_at)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM routed AS r JOIN winners AS w ON r.run_id = w.run_id AND r.slot = w.slot
WHERE r.file_id <> w.winner_file_id
"""

LATE_UPLOADS_SQL = f"""
SELECT file_id, run_id, file_name, slot, arrived_at,
       CAST(floor((epoch_us(arrived_at) - epoch_us(month_end)) / 86400000000.0) AS INTEGER) AS days_late
FROM (
    SELECT *, make_timestamptz(CAST(substr(run_id, -4) AS INTEGER), CAST(substr(run_id, -6, 2) AS INTEGER),
                               1, 0, 0, 0, 'UTC') + INTERVAL 1 MONTH AS month_end
    FROM ({ROUTED_SQL}) AS routed
) AS dated
WHERE epoch_us(arrived_at) - epoch_us(month_end) > 864000000000
"""


def winners_as_of(routed: DataFrame, moments: DataFrame, suppliers=BUILT_IN_SUPPLIERS) -> DataFrame:
    """For each moment (``request_id, run_id, requested_at``), the winning file of every
    slot among the cycle's files that had arrived by then.

    An as-of join without pairing rows: files and moments share one timeline per
    (cycle, slot), files first at equal times, and a running maximum of
    ``(arrived_at, path)`` and a running file count give each moment its winner
    and candidate count. Both run within each day, and then across the days before it, so that no
    task orders a whole timeline. Slots with no file yet give no row.
    """
    slots = [LEDGER_SLOT] + [s.supplier_id for s in suppliers]
    best = F.struct("arrived_at", "path", "file_id", "file_name")
    files = routed.where(F.col("slot").isNotNull()).select(
        "run_id",
        "slot",
        F.col("arrived_at").alias("_t"),
        F.lit(0).alias("_order"),
        best.alias("_file"),
        F.lit(None).cast("bigint").alias("request_id"),
    )
    marks = moments.select(
        "run_id",
        F.explode(F.array(*[F.lit(s) for s in slots])).alias("slot"),
        F.col("requested_at").alias("_t"),
        F.lit(1).alias("_order"),
        F.lit(None).cast(files.schema["_file"].dataType).alias("_file"),
        "request_id",
    )
    keys = ["run_id", "slot", "_day"]
    events = files.unionByName(marks).withColumn("_day", F.to_date("_t"))
    within = Window.partitionBy(*keys).orderBy("_t", "_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("run_id", "slot").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(*keys).agg(F.max("_file").alias("_last"), F.count("_file").alias("_files")).select(
        *keys, F.max("_last").over(before).alias("_best_before"), F.sum("_files").over(before).alias("_files_before")
    )
    return (
        events.withColumn("_best_today", F.max("_file").over(within))
        .withColumn("_files_today", F.count("_file").over(within))
        .where(F.col("_order") == 1)
        .join(days, keys)
        .withColumn("_best", F.greatest("_best_today", "_best_before"))
        .where(F.col("_best").isNotNull())
        .select(
            "request_id",
            "run_id",
            "slot",
            F.col("_best.file_id").alias("file_id"),
            F.col("_best.file_name").alias("file_name"),
            F.col("_best.arrived_at").alias("arrived_at"),
            (F.col("_files_today") + F.coalesce("_files_before", F.lit(0))).alias("candidates"),
        )
    )


def readiness_of_winners(winners: DataFrame, keys: list[str], suppliers=BUILT_IN_SUPPLIERS) -> DataFrame:
    """``has_ledger``, ``invoice_slots`` and ``ready`` from one winner row per present slot."""
    slot = F.col("slot")
    return (
        winners.groupBy(*keys)
        .agg(
            F.max(slot == LEDGER_SLOT).alias("has_ledger"),
            F.count_if(slot.isin(*[s.supplier_id for s in suppliers])).cast("int").alias("invoice_slots"),
        )
        .withColumn("ready", F.col("has_ledger") & (F.col("invoice_slots") >= 1))
    )
