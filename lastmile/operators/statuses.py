"""Delivery status events: validation, first and latest status, pending parcels.

A posted status body reads ``{"order_id": 17, "tracking_number": "JVLG0000000002",
"status": "delivered", "status_time": "2024-03-02T08:00:00.500000"}``. Status
text is an open vocabulary kept exactly as posted. The reporting table keeps
the first status of an order by arrival; the tracking ledger keeps the latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.functions import json as J
from lastmile.functions.text import DIGITS_PATTERN
from lastmile.functions.time import parse_wire_time
from lastmile.operators.common import STATUS_ARRIVAL, first_by, keep_where, last_by, ranked, spread

STATUS_ENDPOINT = "/send-status"
MAX_TRACKING_CHARS = 50
MAX_STATUS_CHARS = 20
EVENT_COLUMNS = ["recv_id", "received_at", "order_id", "tracking_number", "status", "status_date"]


def status_validate(feed: DataFrame, dealt: bool = False) -> DataFrame:
    """Every posted status with its typed fields, or a reject reason.

    Accepted: posted to the status endpoint; the body is a JSON object with
    ``order_id`` a JSON integer or a string of decimal digits fitting 64 bits,
    ``tracking_number`` a string of at most 50 characters, ``status`` a string
    of at most 20 characters and ``status_time`` a wire time, renamed
    ``status_date``.
    """
    parsed = spread(feed, dealt).select("recv_id", "received_at", "endpoint", J.parse(F.col("body")).alias("_v"))
    v = F.col("_v")
    oid, tn, st, tm = (J.field(v, "order_id"), J.field(v, "tracking_number"),
                       J.field(v, "status"), J.field(v, "status_time"))
    oid_text = F.when(J.is_string(oid), J.as_string(oid))
    order_id = (F.when(J.is_integer(oid), J.as_long(oid))
                .when(oid_text.rlike(DIGITS_PATTERN), oid_text.try_cast("long")))
    tn_text = F.when(J.is_string(tn), J.as_string(tn))
    st_text = F.when(J.is_string(st), J.as_string(st))
    status_date = F.when(J.is_string(tm), parse_wire_time(J.as_string(tm)))
    typed = parsed.select("recv_id", "received_at", "endpoint", "_v",
                          order_id.alias("_oid"), tn_text.alias("_tn"), st_text.alias("_st"),
                          status_date.alias("_sd"))
    reason = (F.when(F.col("endpoint") != STATUS_ENDPOINT, F.lit("not posted to the status endpoint"))
              .when(F.col("_v").isNull(), F.lit("body is not valid JSON"))
              .when(F.col("_oid").isNull(),
                    F.when(J.kind(F.col("_v")).startswith("OBJECT"),
                           F.lit("order_id missing or not an integer"))
                    .otherwise(F.lit("body is not a JSON object")))
              .when(F.col("_tn").isNull(), F.lit("tracking_number missing or not a string"))
              .when(F.length("_tn") > MAX_TRACKING_CHARS, F.lit("tracking_number too long"))
              .when(F.col("_st").isNull(), F.lit("status missing or not a string"))
              .when(F.length("_st") > MAX_STATUS_CHARS, F.lit("status too long"))
              .when(F.col("_sd").isNull(), F.lit("status_time missing or not an ISO time")))
    judged = typed.select("*", reason.alias("reject_reason"))
    ok = F.col("reject_reason").isNull()
    return judged.select(
        "recv_id", "received_at",
        F.when(ok, F.col("_oid")).alias("order_id"),
        F.when(ok, F.col("_tn")).alias("tracking_number"),
        F.when(ok, F.col("_st")).alias("status"),
        F.when(ok, F.col("_sd")).alias("status_date"),
        "reject_reason")


def accepted_statuses(feed: DataFrame, dealt: bool = False) -> DataFrame:
    """Accepted status events with their arrival time."""
    return keep_where(status_validate(feed, dealt), F.col("reject_reason").isNull(), EVENT_COLUMNS)


def rejected_statuses(feed: DataFrame) -> DataFrame:
    """Posted statuses that are not accepted, with a reason."""
    return keep_where(status_validate(feed), F.col("reject_reason").isNotNull(), ["recv_id", "received_at", "reject_reason"])


def first_status(events: DataFrame) -> DataFrame:
    """The first event by arrival (received_at, recv_id) of every order id."""
    return first_by(events, ["order_id"], list(STATUS_ARRIVAL),
                    ["recv_id", "tracking_number", "status", "status_date"])


def latest_status(events: DataFrame) -> DataFrame:
    """The last event by arrival of every order id."""
    return last_by(events, ["order_id"], list(STATUS_ARRIVAL), ["status", "status_date"])


def status_merge(report_orders: DataFrame, events: DataFrame) -> DataFrame:
    """Status and status_date of each report order from its first event;
    events for other orders change nothing."""
    first = first_status(events).select("order_id", "status", "status_date")
    return report_orders.select("order_id").join(first, "order_id", "left")


def ledger_status_update(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Ledger rows with the status of their order's latest event; rows of orders
    without one keep the status they have, if ``ledger`` holds any. ``changed``
    tells whether the status differs from that of before."""
    latest = latest_status(events).select("order_id", F.col("status").alias("_new"))
    old = F.col("status") if "status" in ledger.columns else F.lit(None).cast("string")
    status = F.coalesce(F.col("_new"), old)
    return (ledger.join(latest, "order_id", "left")
            .select("reply_id", "order_id", "tracking_number", status.alias("status"),
                    (~status.eqNullSafe(old)).alias("changed")))


def pending_parcels(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Ledger rows whose order has no status event."""
    return (ledger.join(events.select("order_id"), "order_id", "left_anti")
            .select("reply_id", "order_id", "tracking_number"))


def pending_count(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Number of pending ledger rows and of all ledger rows, in one pass."""
    has_status = events.select("order_id").distinct().withColumn("_has", F.lit(True))
    joined = ledger.join(has_status, "order_id", "left")
    return joined.agg(F.count_if(F.col("_has").isNull()).alias("n"),
                      F.count(F.lit(1)).alias("total"))


def pending_sample(ledger: DataFrame, events: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``k`` pending rows: the smallest MD5 digests of
    '<seed>:<tracking_number>', ties by tracking number then reply id."""
    pending = pending_parcels(ledger, events).withColumn(
        "_digest", F.md5(F.concat(F.lit(f"{seed}:"), F.col("tracking_number"))))
    top = ranked(pending, [F.col("_digest"), F.col("tracking_number"), F.col("reply_id")], k)
    return top.select("rank", "reply_id", "order_id", "tracking_number")


def status_conflicts(events: DataFrame) -> DataFrame:
    """Orders whose first and latest status differ as exact text."""
    arrival = F.struct(*STATUS_ARRIVAL)
    per_order = events.groupBy("order_id").agg(
        F.min_by("status", arrival).alias("first_status"),
        F.max_by("status", arrival).alias("last_status"),
        F.count(F.lit(1)).alias("n_events"))
    return per_order.where(F.col("first_status") != F.col("last_status"))
