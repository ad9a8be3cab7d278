"""Carrier replies, the tracking ledger and tracking numbers.

Each carrier request is a row with the order reference as sent and the
reply: ``{"order_id": 17, "tracking_number": "JVLG0000000002"}`` on HTTP
200. Accepted replies form the tracking ledger; the later one wins when an
order received several numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.functions import json as J
from lastmile.functions.text import (TRACKING_PATTERN, signed_long, strip_spaces,
                                     tracking_number, tracking_value)
from lastmile.operators.common import REPLY_ARRIVAL, keep_where, last_by, spread
from lastmile.operators.sequence import consecutive_rank

LAST_NUMBER = 9_999_999_999  # the largest of ten digits
LEDGER_COLUMNS = ["reply_id", "sent_at", "order_id", "tracking_number"]


def tracking_request_validate(replies: DataFrame) -> DataFrame:
    """A request is valid when its order reference, stripped of spaces, is an
    optional minus and decimal digits that fit 64 bits."""
    order_id = signed_long(strip_spaces(F.col("order_ref")))
    return replies.select("reply_id", "order_ref", order_id.alias("order_id"),
                          order_id.isNotNull().alias("valid"))


def with_accepted(replies: DataFrame) -> DataFrame:
    """Replies with a struct ``accepted``: the integer ``order_id`` and the string
    ``tracking_number`` in the body of an HTTP 200 reply, null where there are none."""
    parsed = replies.withColumn("_v", J.parse(F.when(F.col("status_code") == 200, F.col("body"))))
    oid, tn = J.field(F.col("_v"), "order_id"), J.field(F.col("_v"), "tracking_number")
    typed = parsed.withColumn("accepted", F.struct(
        F.when(J.is_integer(oid), J.as_long(oid)).alias("order_id"),
        F.when(J.is_string(tn), J.as_string(tn)).alias("tracking_number"))).drop("_v")
    whole = F.col("accepted.order_id").isNotNull() & F.col("accepted.tracking_number").isNotNull()
    return typed.withColumn("accepted", F.when(whole, F.col("accepted")))


def accepted_responses(replies: DataFrame, dealt: bool = False) -> DataFrame:
    """HTTP 200 replies whose body holds an integer order_id and a string
    tracking_number; both come from the body."""
    ok = spread(replies.where(F.col("status_code") == 200), dealt).select("reply_id", "sent_at", "status_code", "body")
    typed = with_accepted(ok).select("reply_id", "sent_at", "accepted.*")
    return keep_where(typed, F.col("order_id").isNotNull() & F.col("tracking_number").isNotNull(),
                      LEDGER_COLUMNS)


def failed_replies(replies: DataFrame) -> DataFrame:
    """Requests that produced no ledger row: transport errors, non-200
    replies and 200 replies with unreadable bodies."""
    return replies.join(accepted_responses(replies).select("reply_id"), "reply_id", "left_anti")


def latest_tracking(ledger: DataFrame) -> DataFrame:
    """Per order id, the tracking number of the last assignment by
    (sent_at, reply_id)."""
    return last_by(ledger, ["order_id"], list(REPLY_ARRIVAL), ["tracking_number"])


def tracking_attach(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Order records with the tracking number of their order's last
    assignment; assignments for unknown orders add no row."""
    return orders.join(latest_tracking(ledger), "order_id", "left")


def tracking_match_audit(ledger: DataFrame, orders: DataFrame) -> DataFrame:
    """Whether each assignment found at least one order record."""
    known = orders.select("order_id").distinct().withColumn("matched", F.lit(True))
    return (ledger.join(known, "order_id", "left")
            .select("reply_id", "order_id", "tracking_number",
                    F.coalesce(F.col("matched"), F.lit(False)).alias("matched")))


def last_tracking_value(ledger: DataFrame) -> Column:
    """The highest well-formed tracking number of a ledger as a scalar, or 1
    when there is none, so the first number handed out is 2."""
    return F.coalesce(ledger.select(F.max(tracking_value(F.col("tracking_number")))).scalar(),
                      F.lit(1).cast("long"))


def tracking_next_number(ledger: DataFrame) -> DataFrame:
    """The highest well-formed tracking number and the value after it."""
    numbered = ledger.where(F.col("tracking_number").rlike(TRACKING_PATTERN))
    top = numbered.agg(F.max("tracking_number").alias("last_tracking_number"))
    return top.select("last_tracking_number",
                      F.coalesce(tracking_value(F.col("last_tracking_number")) + 1,
                                 F.lit(1).cast("long")).alias("next_number"))


def assign_numbers(candidates: DataFrame, last: Column, order: list[str]) -> DataFrame:
    """Number ``candidates`` (one row per order id) consecutively by
    ``order`` after ``last``: the i-th gets ``last + i``. Fails once ten
    digits are used up, since later numbers would not be read back."""
    number = last + F.col("rank")
    checked = F.when(number <= LAST_NUMBER, tracking_number(number)).otherwise(
        F.raise_error(F.lit("tracking numbers of ten digits are used up")))
    return consecutive_rank(candidates, order).select("*", checked.alias("tracking_number"))


def parcel_orders(orders: DataFrame) -> DataFrame:
    """Order ids with at least one line and the earliest order time among
    their records with lines."""
    return (orders.where(F.col("line_count") > 0)
            .groupBy("order_id").agg(F.min("order_ts").alias("first_ts")))


def tracking_assign(orders: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Give each order with a parcel its own consecutive tracking number,
    continuing after the ledger's highest number and skipping orders the
    ledger already numbered."""
    candidates = parcel_orders(orders)
    last = F.lit(1).cast("long")
    if ledger is not None:
        candidates = candidates.join(ledger.select("order_id"), "order_id", "left_anti")
        last = last_tracking_value(ledger)
    return assign_numbers(candidates, last, ["first_ts", "order_id"]).select(
        "order_id", "tracking_number")


def duplicate_tracking_requests(ledger: DataFrame) -> DataFrame:
    """Orders holding two or more tracking numbers, with the first and last."""
    arrival = F.struct(*REPLY_ARRIVAL)
    return (ledger.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("n_numbers"),
                 F.min_by("tracking_number", arrival).alias("first_tracking"),
                 F.max_by("tracking_number", arrival).alias("last_tracking"))
            .where(F.col("n_numbers") >= 2))


def untracked_parcels(orders: DataFrame, replies: DataFrame) -> DataFrame:
    """Orders with a parcel and no accepted tracking number, with the number
    of requests sent for them and the outcome of the last one."""
    parcels = orders.where(F.col("line_count") > 0).select("order_id").distinct()
    untracked = parcels.join(accepted_responses(replies).select("order_id"), "order_id", "left_anti")
    requests = replies.select(strip_spaces(F.col("order_ref")).alias("_ref"), "sent_at", "reply_id",
                              "status_code", "error")
    per_ref = (requests.groupBy("_ref")
               .agg(F.count(F.lit(1)).alias("n_requests"),
                    F.max_by(F.struct("status_code", "error"), F.struct(*REPLY_ARRIVAL)).alias("_last")))
    joined = untracked.join(per_ref, untracked["order_id"].cast("string") == per_ref["_ref"], "left")
    return joined.select("order_id", F.coalesce(F.col("n_requests"), F.lit(0)).alias("n_requests"),
                         F.col("_last.status_code").alias("last_status_code"),
                         F.col("_last.error").alias("last_error"))


def tracking_gaps(ledger: DataFrame) -> DataFrame:
    """Ranges of tracking numbers never assigned between the lowest and the
    highest well-formed number of the ledger.

    Distinct numbers are ranked in order; within a run of consecutive numbers
    ``number - rank`` is constant, so runs are groups of that difference.
    Runs are ranked again and each is paired with the next by an equi-join
    on the rank, giving the gap between them."""
    numbers = (ledger.select(tracking_value(F.col("tracking_number")).alias("n"))
               .where(F.col("n").isNotNull()).distinct())
    runs = (consecutive_rank(numbers, ["n"], name="_r")
            .groupBy((F.col("n") - F.col("_r")).alias("_island"))
            .agg(F.min("n").alias("run_start"), F.max("n").alias("run_end")))
    ranked_runs = consecutive_rank(runs, ["run_start"], name="_k")
    nxt = ranked_runs.select((F.col("_k") - 1).alias("_k"), F.col("run_start").alias("_next_start"))
    gaps = ranked_runs.join(nxt, "_k")
    return gaps.select(tracking_number(F.col("run_end") + 1).alias("gap_start"),
                       tracking_number(F.col("_next_start") - 1).alias("gap_end"),
                       (F.col("_next_start") - F.col("run_end") - 1).alias("n_missing"))
