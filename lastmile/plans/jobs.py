"""Batch jobs that read the log tables and write their results.

Every job takes the table folder and an output folder; queries of the same
names run a job into a fresh folder under the shared checkpoint root and
read its main output back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.operators import catalogue, orders, parcels, statuses, tracking
from lastmile.plans.refresh import Logs, read_report, refresh_report
from lastmile.plans.report_store import current_version
from lastmile.schemas import REPORT_COLUMNS
from lastmile.session import run_folder
from lastmile.sources.tables import read_table

ARCHIVE_COLUMNS = ["msg_partition", "msg_offset", "raw_json", "order_id", "zipcode", "order_ts",
                   "line_count", "reject_reason"]


def _logs(spark: SparkSession, folder: str) -> Logs:
    return Logs(read_table(spark, folder, "order_feed"), read_table(spark, folder, "carrier_replies"),
                read_table(spark, folder, "status_feed"))


# Parcels ------------------------------------------------------------------

def run_parcel_batch(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Write the parcel table of the whole feed and the quarantined records."""
    feed = read_table(spark, folder, "order_feed")
    orders.rejected_orders(feed).write.mode("overwrite").parquet(f"{out}/quarantine")
    totals = parcels.parcels(feed, read_table(spark, folder, "item_master"))
    totals.write.mode("overwrite").parquet(f"{out}/parcels")
    return {"parcels": f"{out}/parcels", "quarantine": f"{out}/quarantine"}


def parcel_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parcel table with volume, weight and cost of every message group."""
    paths = run_parcel_batch(spark, folder, run_folder(spark, "parcel-batch"))
    return spark.read.parquet(paths["parcels"])


# Catalogue ----------------------------------------------------------------

def run_item_master_refresh(spark: SparkSession, folder: str, item_table: str) -> str:
    """Replace the item table whole with the catalogue and each item's volume."""
    catalogue.item_volume(read_table(spark, folder, "item_master")).write.mode(
        "overwrite").parquet(item_table)
    return item_table


def item_master_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """The item table after a full replace."""
    table = run_item_master_refresh(spark, folder, f"{run_folder(spark, 'item-table')}/items")
    return spark.read.parquet(table)


# Carrier replies ----------------------------------------------------------

def ingest_carrier_replies(replies: DataFrame, archive: DataFrame, out: str, batch_id: int) -> None:
    """Append accepted replies to the tracking ledger and failed calls to the
    failure table, both partitioned by ingest batch; write each archived
    order record's tracking number and the assignments without an order."""
    ledger = tracking.accepted_responses(replies)
    ledger.write.mode("overwrite").parquet(f"{out}/ledger/batch_id={batch_id}")
    tracking.failed_replies(replies).write.mode("overwrite").parquet(
        f"{out}/failures/batch_id={batch_id}")
    ledger_all = replies.sparkSession.read.parquet(f"{out}/ledger")
    tracking.tracking_attach(archive.select("msg_partition", "msg_offset", "order_id"),
                             ledger_all).write.mode("overwrite").parquet(f"{out}/order_tracking")
    tracking.tracking_match_audit(ledger_all, archive).write.mode("overwrite").parquet(
        f"{out}/assignment_audit")


def carrier_reply_job(spark: SparkSession, folder: str) -> DataFrame:
    """The tracking ledger: one row per accepted carrier reply."""
    out = run_folder(spark, "carrier-replies")
    archive = orders.valid_orders(read_table(spark, folder, "order_feed"))
    ingest_carrier_replies(read_table(spark, folder, "carrier_replies"), archive, out, 0)
    return spark.read.parquet(f"{out}/ledger").select(*tracking.LEDGER_COLUMNS)


# Warehouse ----------------------------------------------------------------

def analytics_refresh(spark: SparkSession, folder: str, report_path: str, cursor_path: str):
    """One warehouse sync from the table folder's logs."""
    return refresh_report(spark, _logs(spark, folder), report_path, cursor_path)


def analytics_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """The report built up to the last recorded sync, then refreshed with
    everything after it."""
    out = run_folder(spark, "analytics-refresh")
    report, cursors = f"{out}/report", f"{out}/cursors"
    sync_log = read_table(spark, folder, "sync_log")
    last_sync = sync_log.agg(F.max("synced_at")).first()[0]
    logs = _logs(spark, folder)
    if last_sync is not None:
        refresh_report(spark, logs, report, cursors, upto=last_sync)
    refresh_report(spark, logs, report, cursors)
    return read_report(spark, report)


def sync_boundaries(sync_log: DataFrame) -> list:
    """Distinct recorded sync times in ascending order. The sync history
    holds one row per sync, not per record, so it is collected."""
    return [r[0] for r in sync_log.select("synced_at").distinct().orderBy("synced_at").collect()]


def analytics_refresh_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the report at every recorded sync time and once more at the
    end; one row per round with the report's size at its boundary."""
    out = run_folder(spark, "analytics-replay")
    report, cursors = f"{out}/report", f"{out}/cursors"
    logs = _logs(spark, folder)
    rows = []
    bounds = sync_boundaries(read_table(spark, folder, "sync_log")) + [None]
    for i, bound in enumerate(bounds, start=1):
        refresh_report(spark, logs, report, cursors, upto=bound)
        counts = read_report(spark, report).agg(
            F.count(F.lit(1)), F.count("tracking_number"), F.count("status")).first()
        rows.append((i, bound, counts[0], counts[1], counts[2]))
    return spark.createDataFrame(
        rows, "round int, boundary timestamp, n_orders bigint, n_tracked bigint, n_with_status bigint")


def report_change_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each recorded sync, and one more at the end, added to the report or changed in it."""
    out = run_folder(spark, "report-changes")
    report, logs = f"{out}/report", _logs(spark, folder)
    rounds, version = [], 0
    for i, bound in enumerate(sync_boundaries(read_table(spark, folder, "sync_log")) + [None], start=1):
        refresh_report(spark, logs, report, f"{out}/cursors", upto=bound)
        held = current_version(spark, report)
        if held.number > version:  # a round without a change makes no version
            rounds.append(held.changes().select(F.lit(i).alias("round"), "order_id", "change", *REPORT_COLUMNS[1:]))
            version = held.number
    return reduce(DataFrame.unionByName, rounds or [current_version(spark, report).changes().select(
        F.lit(0).alias("round"), "order_id", "change", *REPORT_COLUMNS[1:])])


# Tracking numbers ---------------------------------------------------------

def assign_tracking_round(spark: SparkSession, records: DataFrame, ledger_path: str,
                          round_no: int, has_ledger: bool) -> None:
    """Number the parcels of one batch after the ledger's highest number,
    skipping orders the ledger holds, and write the round into the ledger.
    Rerunning a round overwrites it with the same numbers."""
    ledger = None
    if has_ledger:
        ledger = spark.read.parquet(ledger_path).where(F.col("round") < round_no)
    assigned = tracking.tracking_assign(records, ledger)
    assigned.write.mode("overwrite").parquet(f"{ledger_path}/round={round_no}")


def tracking_assign_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Tracking numbers assigned batch after batch at each recorded sync."""
    out = run_folder(spark, "tracking-rounds")
    ledger_path = f"{out}/ledger"
    feed = read_table(spark, folder, "order_feed")
    bounds = sync_boundaries(read_table(spark, folder, "sync_log")) + [None]
    lo = None
    for i, bound in enumerate(bounds, start=1):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("msg_ts") > F.lit(lo))
        if bound is not None:
            cond = cond & (F.col("msg_ts") <= F.lit(bound))
        assign_tracking_round(spark, orders.valid_orders(feed.where(cond)), ledger_path, i, i > 1)
        lo = bound
    return spark.read.parquet(ledger_path).select("order_id", "tracking_number",
                                                  F.col("round").cast("int"))


# Statuses -----------------------------------------------------------------

def status_ingest_batch(feed: DataFrame, out: str, batch_id: int) -> None:
    """Validate one batch of posted statuses: accepted events go to the
    status log, rejects to the quarantine, both under the batch id."""
    statuses.rejected_statuses(feed).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
    statuses.accepted_statuses(feed).write.mode("overwrite").parquet(f"{out}/status_log/batch_id={batch_id}")
