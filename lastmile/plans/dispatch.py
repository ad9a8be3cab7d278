"""Posting each parcel to the carrier once and keeping what comes back."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.operators.common import keep_where
from lastmile.operators.dispatch import carrier_dispatch, http_client
from lastmile.operators.parcels import PARCEL_KEY, parcel_encode
from lastmile.operators.tracking import with_accepted
from lastmile.sources.tables import append_new, children, path_kind

REPLY_COLUMNS = [*PARCEL_KEY, "status_code", "body", "error"]


def posting_to(url: str, partitions: int | None = None) -> Callable[[DataFrame], DataFrame]:
    """A ``send`` function for ``dispatch_parcels`` that posts over HTTP."""
    return lambda parcels: carrier_dispatch(parcel_encode(parcels, keep=PARCEL_KEY), http_client(url), partitions, keep=PARCEL_KEY)


def dispatch_parcels(parcels: DataFrame, archive: DataFrame, send: Callable[[DataFrame], DataFrame], out: str) -> None:
    """Post the parcels (``parcel_totals`` rows) that have no reply under ``out`` yet.

    ``send`` turns parcels into replies with the parcel's key, ``status_code``,
    ``body`` and ``error``. Replies are stored in ``replies`` before anything reads
    them, so no later step posts again. From there, accepted ones go to ``ledger``,
    failed ones to ``failures``, each order record of ``archive`` gets its last
    tracking number in ``order_tracking``, and ``unmatched`` lists ledger rows whose
    order isn't archived. A run that was cut short is completed by the next.
    """
    spark = parcels.sparkSession
    if path_kind(spark, f"{out}/replies"):
        done = spark.read.parquet(f"{out}/replies").select(*[F.col(c).alias(f"_{c}") for c in PARCEL_KEY])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PARCEL_KEY]
        parcels = parcels.join(done, same[0] & same[1] & same[2], "left_anti")
    send(parcels).select(*REPLY_COLUMNS, F.current_timestamp().alias("stored_at")).write.mode("append").parquet(f"{out}/replies")

    replies = with_accepted(spark.read.parquet(f"{out}/replies"))
    accepted = keep_where(replies, F.col("accepted").isNotNull(), [*PARCEL_KEY, "stored_at", "accepted"]).select(
        *PARCEL_KEY, "stored_at", F.col("accepted.order_id").alias("reply_order_id"), "accepted.tracking_number")
    append_new(accepted, f"{out}/ledger", PARCEL_KEY)
    append_new(keep_where(replies, F.col("accepted").isNull(), [*REPLY_COLUMNS, "stored_at"]), f"{out}/failures", PARCEL_KEY)
    ledger = spark.read.parquet(f"{out}/ledger")
    last = ledger.groupBy(F.col("reply_order_id").alias("order_id")).agg(
        F.max_by("tracking_number", F.struct("stored_at", "order_ts", "tracking_number")).alias("tracking_number"))
    archive.select("msg_partition", "msg_offset", "order_id").join(last, "order_id", "left").write.mode("overwrite").parquet(f"{out}/order_tracking")
    known = spark.read.parquet(f"{out}/order_tracking").select(F.col("order_id").alias("reply_order_id"))  # each archived order
    ledger.join(known, "reply_order_id", "left_anti").write.mode("overwrite").parquet(f"{out}/unmatched")


def retry_requests(first_calls: DataFrame, call: Callable[[DataFrame], DataFrame], out: str) -> DataFrame:
    """Call the carrier again for orders whose request failed for a passing cause,
    until each is accepted or refused for good.

    ``first_calls`` has one row per order: ``order_id``, ``status_code``, ``body`` and
    ``error`` of its first call. ``call`` gets ``order_id`` and ``call_no`` of the calls to make
    and returns rows with ``order_id``, ``status_code``, ``body`` and ``error``; an order that it leaves
    out waits for the next run. All replies are stored under ``<out>/calls``, a part for each
    round, before anything reads them, and accepted ones also in ``<out>/ledger``. So a
    second run calls only orders whose last failure may still pass.

    Returns the last call of every order that had to be called again: ``order_id``,
    ``n_calls``, ``status_code``, ``error`` and ``tracking_number``.
    """
    spark, calls = first_calls.sparkSession, f"{out}/calls"
    columns = ["order_id", "call_no", "status_code", "body", "error"]
    passing = "accepted IS NULL AND (status_code IS NULL OR status_code >= 500)"
    if not path_kind(spark, calls):
        with_accepted(first_calls).where(passing).select("order_id", F.lit(1).cast("long").alias("call_no"), *columns[2:]).write.parquet(f"{calls}/round=1")
    while True:
        stored = spark.read.parquet(calls)
        last = stored.groupBy("order_id").agg(F.max_by(F.struct(*columns[1:]), "call_no").alias("last")).select("order_id", "last.*")
        judged = with_accepted(last)
        waiting = judged.where(passing).select("order_id", (F.col("call_no") + 1).alias("call_no"))
        part = f"{calls}/round={max(int(name.removeprefix('round=')) for name in children(spark, calls)) + 1}"
        call(waiting).join(waiting, "order_id").select(*columns).write.parquet(part)
        if spark.read.parquet(part).isEmpty():
            break
    found = judged.select("order_id", F.col("call_no").alias("n_calls"), "status_code", "error", "accepted.tracking_number")
    append_new(found.where("tracking_number IS NOT NULL").select("order_id", "tracking_number"), f"{out}/ledger", ["order_id"])
    return found


def dispatched(replies: DataFrame) -> DataFrame:
    """Stored replies with the tracking number of the accepted ones."""
    return with_accepted(replies).select(*REPLY_COLUMNS, "accepted.tracking_number")
