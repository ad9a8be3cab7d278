"""Queries over a folder of log tables.

Each function takes a session and the folder holding ``order_feed``,
``item_master``, ``carrier_replies``, ``status_feed`` and ``sync_log`` and
returns a DataFrame. Nothing runs until the caller acts on it, except where a query writes a table first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.operators import catalogue, history, orders, parcels, quality, reports, statuses, tracking
from lastmile.operators import warehouse
from lastmile.plans.named_tables import insert_after_last_sync, update_ledger
from lastmile.schemas import REPORT_COLUMNS
from lastmile.session import run_folder
from lastmile.sources.tables import read_table


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_feed")


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "item_master")


def _replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "carrier_replies")


def _status_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "status_feed")


def _sync_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sync_log")


def _valid(spark, folder):
    return orders.valid_orders(_feed(spark, folder))


def _ledger(spark, folder):
    return tracking.accepted_responses(_replies(spark, folder))


def _events(spark, folder):
    return statuses.accepted_statuses(_status_feed(spark, folder))


def _first_lines(spark, folder):
    first = orders.first_orders(_valid(spark, folder), ["msg_ts", "zipcode", "items", "order_ts"])
    return orders.explode_lines(first.drop("msg_ts"))


def _first_parcels(spark, folder):
    return parcels.first_record_parcels(_feed(spark, folder), _items(spark, folder))


def _report_wide(spark, folder):
    first = orders.first_orders(_valid(spark, folder))
    return warehouse.report_rows(first, _ledger(spark, folder), _events(spark, folder))


# Orders -------------------------------------------------------------------

def order_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Valid order messages with typed columns and the lines renamed items."""
    return orders.order_decode(_feed(spark, folder))


def order_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order line of every valid order message."""
    return orders.order_explode(_feed(spark, folder))


def order_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each valid order message."""
    return orders.order_line_count(_feed(spark, folder))


def duplicate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order messages whose id was seen before, resends told from reuse."""
    return orders.duplicate_orders(_feed(spark, folder))


def order_payload_profile(spark: SparkSession, folder: str) -> DataFrame:
    """JSON type of each top-level field across all order messages."""
    from lastmile.functions.json import utf8_text

    return quality.payload_type_profile(_feed(spark, folder), utf8_text(F.col("msg_value")))


def zipcode_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose zipcode is not well-formed, with the kind of fault."""
    first = orders.first_orders(_valid(spark, folder), ["msg_ts", "zipcode"])
    return quality.zipcode_format_audit(first)


def order_feed_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Daily lag of order messages behind their order time."""
    return reports.order_feed_lag(_valid(spark, folder))


def order_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines and zipcodes per hour of day."""
    first = orders.first_orders(_valid(spark, folder), ["msg_ts", "zipcode", "order_ts", "line_count"])
    return reports.order_hourly_profile(first)


# Catalogue and parcels ----------------------------------------------------

def item_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalogue item's volume."""
    return catalogue.item_volume(_items(spark, folder))


def item_catalog_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue items with missing measures, weight or price."""
    return catalogue.item_catalog_quality(_items(spark, folder))


def line_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with catalogue measures; unknown items keep null measures."""
    lines = orders.order_explode(_feed(spark, folder))
    return parcels.line_enrich(lines, _items(spark, folder)).select(*parcels.ENRICHED_COLUMNS)


def line_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Line volume, weight and cost in 64-bit integers."""
    lines = orders.order_explode(_feed(spark, folder))
    enriched = parcels.line_enrich(lines, _items(spark, folder))
    return parcels.line_measures(enriched).select(*parcels.MEASURE_COLUMNS)


def parcel_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, weight and cost per parcel over every valid message."""
    return parcels.parcels(_feed(spark, folder), _items(spark, folder))


def parcel_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Total cost of each parcel."""
    return parcel_totals(spark, folder).select(*parcels.PARCEL_KEY, "total_cost")


def parcel_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Parcels as keyed JSON wire messages."""
    return parcels.parcel_encode(parcel_totals(spark, folder))


def unknown_item_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines naming items missing from the catalogue, per item."""
    return reports.unknown_item_lines(_first_lines(spark, folder), _items(spark, folder))


def item_daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Daily demand per item, flagged by catalogue membership."""
    return reports.item_daily_demand(_first_lines(spark, folder), _items(spark, folder))


def top_items_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """The ten items ordered in the largest quantity."""
    return reports.top_items_by_quantity(_first_lines(spark, folder))


def zipcode_daily_parcels(spark: SparkSession, folder: str) -> DataFrame:
    """Daily parcels, volume, weight and cost per zipcode."""
    return reports.zipcode_daily_parcels(_first_parcels(spark, folder))


def top_zipcodes_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    """The ten zipcodes receiving the largest parcel volume."""
    return reports.top_zipcodes_by_volume(_first_parcels(spark, folder))


def zipcode_area_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Parcels and cost by area and day with subtotals and a grand total."""
    return reports.zipcode_area_rollup(_first_parcels(spark, folder))


# Carrier and tracking -----------------------------------------------------

def tracking_request_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Tracking requests split by whether their order reference is an integer."""
    return tracking.tracking_request_validate(_replies(spark, folder))


def accepted_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Successful carrier replies with their order id and tracking number."""
    return _ledger(spark, folder)


def tracking_attach(spark: SparkSession, folder: str) -> DataFrame:
    """Order records with their order's latest tracking number."""
    recs = _valid(spark, folder).select("msg_partition", "msg_offset", "order_id")
    return tracking.tracking_attach(recs, _ledger(spark, folder)).select(
        "msg_partition", "msg_offset", "order_id", "tracking_number")


def tracking_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each tracking assignment found an archived order."""
    return tracking.tracking_match_audit(_ledger(spark, folder), _valid(spark, folder))


def tracking_next_number(spark: SparkSession, folder: str) -> DataFrame:
    """The next free tracking number after the ledger's highest."""
    return tracking.tracking_next_number(_ledger(spark, folder))


def tracking_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive tracking numbers for every order with a parcel."""
    return tracking.tracking_assign(_valid(spark, folder))


def duplicate_tracking_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that received more than one tracking number."""
    return tracking.duplicate_tracking_requests(_ledger(spark, folder))


def untracked_parcels(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with a parcel and no accepted tracking number."""
    return tracking.untracked_parcels(_valid(spark, folder), _replies(spark, folder))


def carrier_reply_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily carrier call outcomes per status code."""
    return reports.carrier_reply_daily(_replies(spark, folder))


# History ------------------------------------------------------------------

def order_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Track and trace: each order's messages, carrier calls and statuses in order of time."""
    return history.order_timeline(_valid(spark, folder), _replies(spark, folder), _events(spark, folder))


def pending_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Parcels with a tracking number and no status yet at the end of each day."""
    return history.pending_backlog(_ledger(spark, folder), _events(spark, folder))


def order_feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Order messages lost from the topic, between runs of offsets that are there."""
    return history.offset_runs(_feed(spark, folder))


def parcel_emit_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how long messages wait for the parcel stream's watermark."""
    return history.emit_delays(_valid(spark, folder))


# Statuses -----------------------------------------------------------------

def status_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Every posted status accepted with typed fields or rejected with a reason."""
    return statuses.status_validate(_status_feed(spark, folder)).drop("received_at")


def first_status(spark: SparkSession, folder: str) -> DataFrame:
    """The first status event of every order by arrival."""
    return statuses.first_status(_events(spark, folder))


def status_merge(spark: SparkSession, folder: str) -> DataFrame:
    """First status of every known order; later events never replace it."""
    return statuses.status_merge(_valid(spark, folder).select("order_id").distinct(),
                                 _events(spark, folder))


def ledger_status_update(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger as written with each order's latest status, and which rows changed."""
    path, _ = update_ledger(_ledger(spark, folder), _events(spark, folder), run_folder(spark, "ledger"))
    return spark.read.parquet(path)


def pending_parcels(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger entries without a delivery status."""
    return statuses.pending_parcels(_ledger(spark, folder), _events(spark, folder))


def pending_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of pending and of all ledger entries."""
    return statuses.pending_count(_ledger(spark, folder), _events(spark, folder))


def pending_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable sample of five pending ledger entries."""
    return statuses.pending_sample(_ledger(spark, folder), _events(spark, folder), k=5, seed=42)


def payload_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """JSON type of each top-level field across all posted status bodies."""
    return quality.payload_type_profile(_status_feed(spark, folder), F.col("body"))


def status_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily accepted events and distinct orders per status."""
    return reports.status_daily_counts(_events(spark, folder))


def status_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose first and latest status differ."""
    return statuses.status_conflicts(_events(spark, folder))


def stuck_parcels(spark: SparkSession, folder: str) -> DataFrame:
    """Parcels tracked at least a week ago with no status event."""
    return reports.stuck_parcels(_ledger(spark, folder), _events(spark, folder),
                                 _status_feed(spark, folder))


def unmatched_status_events(spark: SparkSession, folder: str) -> DataFrame:
    """Status events of unknown orders or with unassigned tracking numbers."""
    return reports.unmatched_status_events(_events(spark, folder), _valid(spark, folder),
                                           _ledger(spark, folder))


# Warehouse ----------------------------------------------------------------

def analytics_report(spark: SparkSession, folder: str) -> DataFrame:
    """The per-order reporting table."""
    return _report_wide(spark, folder).select(*REPORT_COLUMNS)


def analytics_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid order record shaped as a warehouse row."""
    return warehouse.analytics_rows(_valid(spark, folder))


def analytics_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that the next sync appends to the order table under its order-id key."""
    return insert_after_last_sync(_valid(spark, folder), _sync_log(spark, folder))


def orders_since(spark: SparkSession, folder: str) -> DataFrame:
    """Orders strictly later than the orders cursor."""
    return warehouse.orders_since(_valid(spark, folder), _sync_log(spark, folder)).select(
        "msg_partition", "msg_offset", "order_id", "order_ts")


def statuses_since(spark: SparkSession, folder: str) -> DataFrame:
    """Status events strictly later than the parcel cursor."""
    return warehouse.statuses_since(_events(spark, folder), _sync_log(spark, folder)).select(
        "recv_id", "order_id", "status", "status_date")


def sync_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Each sync cursor before and after one sync."""
    return warehouse.sync_cursor(_valid(spark, folder), _events(spark, folder), _sync_log(spark, folder))


def sync_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read by one warehouse sync."""
    return warehouse.sync_counts(_valid(spark, folder), _events(spark, folder), _sync_log(spark, folder))


def cursor_missed_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Status events an event-time cursor skips for ever."""
    return warehouse.cursor_missed_statuses(_events(spark, folder), _sync_log(spark, folder))


def delivery_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Order-to-delivery time of delivered orders."""
    return warehouse.delivery_lead_time(analytics_report(spark, folder))


def order_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Daily funnel from orders to deliveries."""
    return reports.order_status_funnel(_report_wide(spark, folder))


# Models and exports -------------------------------------------------------

def _model_inputs(spark, folder):
    from lastmile.operators import models

    first = orders.first_orders(_valid(spark, folder))
    return models.parcel_features(_first_parcels(spark, folder), first)


def delivery_failure_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that an open parcel's first status will not be delivered."""
    from lastmile.operators import models

    return models.delivery_failure_model(_model_inputs(spark, folder), statuses.first_status(
        _events(spark, folder)).join(_valid(spark, folder).select("order_id").distinct(), "order_id"))


def daily_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next week's daily parcels and volume per zipcode area."""
    from lastmile.operators import models

    return models.weekday_forecast(models.daily_area_volume(_first_parcels(spark, folder)))


def analytics_jdbc_export(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a warehouse copy holding the report as of the last sync must
    insert or update to match the current report."""
    from lastmile.plans.export import report_changes

    cutoff = _sync_log(spark, folder).select(F.max("synced_at")).scalar()
    feed = _feed(spark, folder).where(F.col("msg_ts") <= cutoff)
    replies = _replies(spark, folder).where(F.col("sent_at") <= cutoff)
    status_feed = _status_feed(spark, folder).where(F.col("received_at") <= cutoff)
    before = warehouse.analytics_report(orders.valid_orders(feed), tracking.accepted_responses(replies),
                                        statuses.accepted_statuses(status_feed))
    return report_changes(analytics_report(spark, folder), before)


# Quarantine monitoring ----------------------------------------------------

def order_reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Order records that cannot be decoded, per UTC arrival day and reason,
    so a change in what producers send shows up the day it starts."""
    from lastmile.functions.time import utc_date

    return (orders.rejected_orders(_feed(spark, folder))
            .groupBy(utc_date(F.col("msg_ts")).alias("day"), "reject_reason")
            .agg(F.count(F.lit(1)).alias("n")))


def status_reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected status posts per UTC receipt day and reason."""
    from lastmile.functions.time import utc_date

    return (statuses.rejected_statuses(_status_feed(spark, folder))
            .groupBy(utc_date(F.col("received_at")).alias("day"), "reject_reason")
            .agg(F.count(F.lit(1)).alias("n")))


def tracking_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Tracking-number ranges never assigned to an accepted reply, to audit
    the carrier's counter after restarts."""
    return tracking.tracking_gaps(_ledger(spark, folder))


def zipcode_weekly_failure_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of first statuses other than delivered per zipcode area and week."""
    return reports.zipcode_weekly_failure_rate(analytics_report(spark, folder))


def items_ordered_together(spark: SparkSession, folder: str) -> DataFrame:
    """Which items are ordered together, to store them side by side."""
    return reports.items_ordered_together(_first_lines(spark, folder))


def delivery_wait_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of parcels delivered within so many days, to tell customers when to expect theirs."""
    return reports.delivery_wait_curve(_ledger(spark, folder), _events(spark, folder), _status_feed(spark, folder))
