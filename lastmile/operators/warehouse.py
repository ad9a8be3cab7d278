"""The per-order reporting table and the sync cursors that feed it.

One report row per order id: the order's first valid record, its lines as
compact JSON, the tracking number of its last accepted reply and the first
status event by arrival (the first status is final). Syncs read the logs
strictly after a cursor; a cursor history table holds one row per sync.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.functions.time import seconds_between
from lastmile.operators.orders import first_orders
from lastmile.operators.statuses import first_status
from lastmile.operators.tracking import latest_tracking
from lastmile.schemas import REPORT_COLUMNS

ORDERS_CURSOR = "orders"
STATUS_CURSOR = "parcel"


def items_json(items: Column) -> Column:
    """Lines as compact JSON, keys item_id then quantity; [] when empty and
    null when absent."""
    return F.to_json(items)


def report_rows(first: DataFrame, ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Report rows of the orders in ``first`` (one row per order id with
    zipcode, items, order_ts and line_count), with tracking from ``ledger``
    and first status from ``events``. Keeps ``line_count``."""
    tracking = latest_tracking(ledger)
    status = first_status(events).select("order_id", "status", "status_date")
    return (first.select("order_id", "zipcode", "items", "order_ts", "line_count")
            .join(tracking, "order_id", "left")
            .join(status, "order_id", "left")
            .select("order_id", "zipcode", items_json(F.col("items")).alias("items"),
                    F.col("order_ts").alias("order_timestamp"), "tracking_number",
                    "status", "status_date", "line_count"))


def analytics_report(orders: DataFrame, ledger: DataFrame, events: DataFrame) -> DataFrame:
    """The reporting table from valid order records, the tracking ledger and
    accepted status events."""
    return report_rows(first_orders(orders), ledger, events).select(*REPORT_COLUMNS)


def analytics_rows(orders: DataFrame) -> DataFrame:
    """Each valid order record shaped as a warehouse row, tracking and
    status still empty."""
    return orders.select(
        "msg_partition", "msg_offset", "order_id", "zipcode",
        items_json(F.col("items")).alias("items"), F.col("order_ts").alias("order_timestamp"),
        F.lit(None).cast("string").alias("tracking_number"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("timestamp").alias("status_date"))


def cursor_value(sync_log: DataFrame, sync_type: str | None) -> Column:
    """Latest cursor of one sync type (or of all types) as a scalar; null
    when the history holds none."""
    rows = sync_log if sync_type is None else sync_log.where(F.col("sync_type") == sync_type)
    return rows.select(F.max("synced_at")).scalar()


def after(col: Column, cursor: Column) -> Column:
    """Strictly later than the cursor; everything when the cursor is null."""
    return cursor.isNull() | (col > cursor)


def orders_since(orders: DataFrame, sync_log: DataFrame) -> DataFrame:
    """Valid order records with an order time strictly after the orders cursor."""
    return orders.where(after(F.col("order_ts"), cursor_value(sync_log, ORDERS_CURSOR)))


def statuses_since(events: DataFrame, sync_log: DataFrame) -> DataFrame:
    """Accepted events with a status date strictly after the parcel cursor."""
    return events.where(after(F.col("status_date"), cursor_value(sync_log, STATUS_CURSOR)))


def _sync_row(name: str, read: DataFrame, value: str, old: Column) -> DataFrame:
    agg = read.agg(F.count(F.lit(1)).alias("n_read"), F.max(value).alias("_max"))
    return agg.select(F.lit(name).alias("sync_type"), old.alias("old_cursor"),
                      F.when(F.col("n_read") > 0, F.col("_max")).otherwise(old).alias("new_cursor"),
                      "n_read")


def sync_cursor(orders: DataFrame, events: DataFrame, sync_log: DataFrame) -> DataFrame:
    """Each cursor before and after one sync: the largest value read, or the
    old cursor when the sync read nothing."""
    o = _sync_row(ORDERS_CURSOR, orders_since(orders, sync_log), "order_ts",
                  cursor_value(sync_log, ORDERS_CURSOR))
    s = _sync_row(STATUS_CURSOR, statuses_since(events, sync_log), "status_date",
                  cursor_value(sync_log, STATUS_CURSOR))
    return o.unionByName(s)


def sync_counts(orders: DataFrame, events: DataFrame, sync_log: DataFrame) -> DataFrame:
    """Rows read by one sync: new orders and new status events."""
    return sync_cursor(orders, events, sync_log).select("sync_type", F.col("n_read").alias("n"))


def cursor_missed_statuses(events: DataFrame, sync_log: DataFrame) -> DataFrame:
    """Events an event-time cursor skips for ever: their status date is at or
    before the parcel cursor but they arrived after it."""
    cursor = cursor_value(sync_log, STATUS_CURSOR)
    return (events.where(cursor.isNotNull() & (F.col("status_date") <= cursor)
                         & (F.col("received_at") > cursor))
            .select("recv_id", "order_id", "status", "status_date", "received_at",
                    seconds_between(F.col("received_at"), F.col("status_date")).alias("delay_seconds")))


def delivery_lead_time(report: DataFrame) -> DataFrame:
    """Seconds from order to recorded delivery for delivered report rows."""
    return (report.where(F.col("status") == "delivered")
            .select("order_id", "order_timestamp", "status_date",
                    seconds_between(F.col("status_date"), F.col("order_timestamp")).alias("lead_seconds")))
