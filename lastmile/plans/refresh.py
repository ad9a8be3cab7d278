"""Incremental maintenance of the per-order reporting table.

One refresh reads the three logs strictly after their cursors and up to an
optional bound, and merges what it read:

* orders seen for the first time are inserted from their first record, with
  the tracking number and first status already in the logs (a status that
  arrived before its order is applied when the order arrives);
* existing orders take the tracking number of a newer assignment, and a
  status only while they have none, so the first status stays final;
* the index of order ids tells on which order dates the touched orders lie;
  only those dates are read, and only dates with an inserted or changed order
  are written anew. ``lastmile.plans.report_store`` keeps the files and makes
  a new version visible at once.

Cursors are appended to a cursor table after the data is written, one row
per log with the largest arrival value read, so a crash before the append
replays the same increment, and replaying changes nothing.

Cursors hold arrival times, so a row that lands with an earlier time than the
cursor is passed over. Where files can land late, keep the report with
``lastmile.streaming.jobs.refresh_from_streams``, which tracks files instead.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lastmile.functions.time import utc_date
from lastmile.operators.common import ORDER_ARRIVAL, REPLY_ARRIVAL, STATUS_ARRIVAL, deal_out
from lastmile.operators.orders import first_orders, valid_orders
from lastmile.operators.statuses import accepted_statuses, first_status
from lastmile.operators.tracking import accepted_responses, latest_tracking
from lastmile.operators.warehouse import report_rows
from lastmile.plans.report_store import ReportVersion, current_version, publish
from lastmile.schemas import REPORT_COLUMNS, SYNC_LOG
from lastmile.sources.tables import path_kind

ORDERS_LOG, TRACKING_LOG, STATUS_LOG = "orders", "tracking", "parcel"
REPORT_FIELDS = ["order_id", "zipcode", "items", "order_timestamp", "tracking_number", "status",
                 "status_date", "line_count", "order_date"]


@dataclass
class Logs:
    """The three append-only logs as raw tables."""
    order_feed: DataFrame
    carrier_replies: DataFrame
    status_feed: DataFrame


@dataclass
class SyncResult:
    orders_read: int
    replies_read: int
    statuses_read: int
    inserted: int
    repeated_ids: int
    partitions_rewritten: int


def read_cursors(spark: SparkSession, cursor_path: str) -> dict[str, object]:
    """Latest cursor per log; a missing log means the beginning of time.
    The cursor table holds one row per sync, so it stays small."""
    if not path_kind(spark, cursor_path):
        return {}
    rows = (spark.read.schema(SYNC_LOG).parquet(cursor_path)
            .groupBy("sync_type").agg(F.max("synced_at").alias("v")).collect())
    return {r["sync_type"]: r["v"] for r in rows}


def _window(col: str, lo, hi) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) > F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(col) <= F.lit(hi))
    return cond


def _sync_key(value) -> str:
    """Partition value naming the window that starts after ``value``."""
    return "start" if value is None else str(int(value.timestamp() * 1_000_000))


def _watched(rows: DataFrame, arrival: str) -> tuple[DataFrame, Observation]:
    """``rows``, and their number and last arrival as counted by the pass that writes them."""
    seen = Observation()
    return rows.observe(seen, F.count(F.lit(1)).alias("n"), F.max(arrival).alias("last")), seen


def _counted(seen: Observation) -> dict:
    """What was counted. Where Spark finds no row at all, it may drop the whole plan and the count with it."""
    try:
        return seen.get
    except Py4JJavaError:
        return {"n": 0, "last": None}


def refresh_report(spark: SparkSession, logs: Logs, report_path: str, cursor_path: str,
                   upto=None, state_root: str | None = None) -> SyncResult:
    """Run one refresh: load log rows after the cursors and at or before
    ``upto`` (everything when None) into the report at ``report_path``.

    Only the rows of this window are read and parsed, once: valid orders, accepted
    replies and status events go to parsed logs under ``state_root``, one
    partition per window, which a replay of the same window overwrites. Everything
    else, also looking back for orders inserted now, reads those parsed logs.
    """
    root = state_root or os.path.dirname(report_path.rstrip("/"))
    cursors = read_cursors(spark, cursor_path)
    sources = {ORDERS_LOG: (logs.order_feed, ORDER_ARRIVAL, valid_orders, "order_log"),
               TRACKING_LOG: (logs.carrier_replies, REPLY_ARRIVAL, accepted_responses, "tracking_ledger"),
               STATUS_LOG: (logs.status_feed, STATUS_ARRIVAL, accepted_statuses, "status_log")}
    read, new = {}, {}
    for name, (raw, (arrival, *keys), parse, folder) in sources.items():
        rows, seen = _watched(raw.where(_window(arrival, cursors.get(name), upto)), arrival)
        window = f"{root}/{folder}/sync={_sync_key(cursors.get(name))}"
        parse(deal_out(rows, keys), dealt=True).write.mode("overwrite").parquet(window)
        read[name], new[name] = _counted(seen), spark.read.parquet(window)

    records = new[ORDERS_LOG]
    held = current_version(spark, report_path)
    repeats_path = f"{root}/repeated_orders/sync={_sync_key(cursors.get(ORDERS_LOG))}"
    repeated_records(records, held).write.mode("overwrite").parquet(repeats_path)
    whole = [spark.read.parquet(f"{root}/{sources[name][3]}").drop("sync") for name in (TRACKING_LOG, STATUS_LOG)]
    n_inserted, n_parts = merge_increment(records, new[TRACKING_LOG], whole[0], new[STATUS_LOG], whole[1], held)
    new_cursors = [(name, seen["last"]) for name, seen in read.items() if seen["n"]]
    if new_cursors:
        spark.createDataFrame(new_cursors, SYNC_LOG).write.mode("append").parquet(cursor_path)
    return SyncResult(*[seen["n"] for seen in read.values()], n_inserted, spark.read.parquet(repeats_path).count(), n_parts)


def repeated_records(records: DataFrame, held: ReportVersion) -> DataFrame:
    """Records of this sync that are not inserted: their order id is already
    in the report, or an earlier record of the same sync has it. The first
    record of each id stays; the rest are reported here."""
    cols = ["msg_partition", "msg_offset", "msg_ts", "order_id"]
    first = first_orders(records, ["msg_partition", "msg_offset"]).select(
        "order_id", F.col("msg_partition").alias("_fp"), F.col("msg_offset").alias("_fo"))
    loaded = held.dates_of(records.select("order_id")).select("order_id", F.lit(True).alias("_loaded"))
    is_first = (F.col("msg_partition") == F.col("_fp")) & (F.col("msg_offset") == F.col("_fo"))
    return (records.join(first.join(loaded, "order_id", "left"), "order_id").where(~is_first | F.col("_loaded"))
            .select(*cols, F.when(is_first, "already in report").otherwise("repeated in sync").alias("reason")))


def merge_increment(records: DataFrame, new_ledger: DataFrame, ledger_all: DataFrame, new_events: DataFrame,
                    events_all: DataFrame, held: ReportVersion) -> tuple[int, int]:
    """Merge new order records, tracking assignments and status events into
    the report whose current version is ``held``. ``ledger_all`` and ``events_all``
    hold everything received so far and are only read for the orders inserted now.
    Returns the number of inserted orders and of rewritten dates."""
    ids = records.select("order_id")
    first_new = first_orders(records).join(held.dates_of(ids), "order_id", "left_anti")
    inserted = report_rows(
        first_new,
        ledger_all.join(ids, "order_id", "left_semi"),
        events_all.join(ids, "order_id", "left_semi"),
    ).withColumn("order_date", utc_date(F.col("order_timestamp"))).select(*REPORT_FIELDS)

    newer_tracking = latest_tracking(new_ledger).withColumnRenamed("tracking_number", "_tn")
    first_new_status = first_status(new_events).select("order_id", F.col("status").alias("_st"), F.col("status_date").alias("_sd"))
    updates = newer_tracking.join(first_new_status, "order_id", "full")
    touched = held.dates_of(new_ledger.select("order_id").unionByName(new_events.select("order_id")))
    # One row per day, so the list is bounded by the days of history.
    touched_dates = {r[0] for r in touched.select("order_date").distinct().collect()}
    tracking_changes = F.col("_tn").isNotNull() & ~F.col("_tn").eqNullSafe(F.col("tracking_number"))
    status_changes = F.col("status").isNull() & F.col("_st").isNotNull()
    changed = held.read(touched_dates).join(updates, "order_id").where(tracking_changes | status_changes).select(
        "order_id", "zipcode", "items", "order_timestamp",
        F.coalesce("_tn", "tracking_number").alias("tracking_number"),
        F.when(F.col("status").isNull(), F.col("_st")).otherwise(F.col("status")).alias("status"),
        F.when(F.col("status").isNull(), F.col("_sd")).otherwise(F.col("status_date")).alias("status_date"),
        "line_count", "order_date")

    version = publish(held, inserted, changed)
    if version is held:
        return 0, 0
    rewritten = [date for date, part in version.parts.items() if part != held.parts.get(date)]
    return version.changes().where(F.col("change") == "insert").count(), len(rewritten)


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    """The reporting table as users query it."""
    return current_version(spark, report_path).read().select(*REPORT_COLUMNS)
