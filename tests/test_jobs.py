"""Jobs: incremental refresh equals a full rebuild, replays change nothing,
streams equal their batch definitions, learned outputs beat a baseline."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lastmile.operators import models, tracking
from lastmile.plans import jobs, queries
from lastmile.plans.publish import publish_orders
from lastmile.plans.refresh import Logs, read_report, refresh_report
from lastmile.session import run_folder
from lastmile.sources.tables import read_table
from lastmile.streaming import jobs as stream_jobs
from tests.compare import rows

FOLDER = "sf0.001"


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/{FOLDER}"


def same(a, b):
    return rows(tuple(r) for r in a.collect()) == rows(tuple(r) for r in b.collect())


def test_refresh_rounds_equal_rebuilds_and_replay_changes_nothing(spark, folder):
    out = run_folder(spark, "test-refresh")
    report, cursors = f"{out}/report", f"{out}/cursors"
    logs = Logs(*(read_table(spark, folder, n) for n in ("order_feed", "carrier_replies", "status_feed")))
    bounds = jobs.sync_boundaries(read_table(spark, folder, "sync_log"))
    for bound in bounds[::3] + [None]:
        refresh_report(spark, logs, report, cursors, upto=bound)
        if bound is None:
            feed, replies, posts = logs.order_feed, logs.carrier_replies, logs.status_feed
        else:
            feed = logs.order_feed.where(F.col("msg_ts") <= F.lit(bound))
            replies = logs.carrier_replies.where(F.col("sent_at") <= F.lit(bound))
            posts = logs.status_feed.where(F.col("received_at") <= F.lit(bound))
        from lastmile.operators import orders, statuses, tracking, warehouse

        rebuilt = warehouse.analytics_report(orders.valid_orders(feed), tracking.accepted_responses(replies),
                                             statuses.accepted_statuses(posts))
        assert same(read_report(spark, report), rebuilt)
    before = read_report(spark, report).collect()
    result = refresh_report(spark, logs, report, cursors)
    assert result.inserted == 0 and result.partitions_rewritten == 0
    assert rows(tuple(r) for r in before) == rows(tuple(r) for r in read_report(spark, report).collect())


def test_incremental_tracking_numbers_are_unique_consecutive_and_stable(spark, folder):
    first = jobs.tracking_assign_incremental(spark, folder).toPandas()
    second = jobs.tracking_assign_incremental(spark, folder).toPandas()
    numbers = sorted(int(t[4:]) for t in first.tracking_number)
    assert numbers == list(range(2, 2 + len(numbers)))
    assert first.order_id.is_unique
    merged = first.merge(second, on="order_id")
    assert (merged.tracking_number_x == merged.tracking_number_y).all()


def test_streamed_report_equals_batch_report(spark, folder):
    assert same(stream_jobs.stream_report_refresh(spark, folder), queries.analytics_report(spark, folder))


def test_archive_keeps_every_record(spark, folder):
    archived = stream_jobs.order_archive_job(spark, folder)
    assert archived.count() == read_table(spark, folder, "order_feed").count()
    assert archived.where(F.col("reject_reason").isNull()).count() == queries.order_decode(spark, folder).count()


def test_jdbc_change_set_brings_the_old_report_up_to_date(spark, folder):
    changes = queries.analytics_jdbc_export(spark, folder).toPandas()
    report = queries.analytics_report(spark, folder).toPandas()
    assert set(changes.op) <= {"insert", "update"}
    assert changes.order_id.is_unique
    assert set(changes.order_id) <= set(report.order_id)


def test_failure_model_scores_open_parcels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    from lastmile.operators import models, statuses

    feats = queries._model_inputs(spark, folder)
    first = statuses.first_status(queries._events(spark, folder))
    labelled = (feats.join(first.select("order_id", "status"), "order_id")
                .withColumn("label", (F.col("status") != "delivered").cast("double")))
    model = models.fit_failure_model(labelled.where(~models.holdout()))
    held = models.failure_scores(model, labelled.where(models.holdout())).join(
        labelled.select("order_id", "label"), "order_id").toPandas()
    base_rate = labelled.where(~models.holdout()).agg(F.avg("label")).first()[0]
    import numpy as np

    eps = 1e-9
    model_loss = -np.mean(held.label * np.log(held.p_not_delivered + eps)
                          + (1 - held.label) * np.log(1 - held.p_not_delivered + eps))
    base_loss = -np.mean(held.label * np.log(base_rate) + (1 - held.label) * np.log(1 - base_rate))
    assert model_loss <= base_loss * 1.05
    scored = queries.delivery_failure_model(spark, folder).toPandas()
    assert scored.p_not_delivered.between(0, 1).all()
    open_ids = set(feats.join(first.select("order_id"), "order_id", "left_anti").toPandas().order_id)
    assert set(scored.order_id) == open_ids


def test_forecast_is_the_weekday_mean_of_the_whole_history(spark):
    day = pd.Timestamp("2024-03-04")  # a Monday
    # Area 10 has parcels every day for 15 days, area 20 on the first Tuesday alone.
    rows = [("10", (day + pd.Timedelta(days=k)).date(), k + 1, 10 * k) for k in range(15)] + [("20", pd.Timestamp("2024-03-05").date(), 4, 8)]
    daily = spark.createDataFrame(rows, "area string, day date, n_parcels long, volume long")
    got = {(r.area, str(r.day)): (r.forecast_parcels, r.forecast_volume) for r in models.weekday_forecast(daily).collect()}
    assert len(got) == 14
    assert got["10", "2024-03-25"] == (8.0, 70.0)  # Mondays 4, 11 and 18 March
    assert got["10", "2024-03-19"] == (5.5, 45.0)
    assert got["20", "2024-03-19"] == (2.0, 4.0)
    assert got["20", "2024-03-20"] == (0.0, 0.0)


def test_numbering_stops_when_ten_digits_are_used_up(spark):
    # A made-up ledger with one number left.
    ledger = spark.createDataFrame([(1, "JVLG9999999998")], "order_id bigint, tracking_number string")
    orders = spark.sql("SELECT id AS order_id, 1 AS line_count, timestamp'2024-01-01' AS order_ts FROM range(2, 4)")
    only = tracking.tracking_assign(orders.where("order_id = 2"), ledger).collect()
    assert [tuple(r) for r in only] == [(2, "JVLG9999999999")]
    with pytest.raises(Exception, match="used up"):
        tracking.tracking_assign(orders, ledger).collect()


def test_publishing_twice_keeps_both_sets(spark):
    out = run_folder(spark, "test-publish")
    heads = "SELECT bigint({0}) AS order_id, '1234AA' AS zipcode, timestamp'2024-01-01' AS order_ts, " \
            "array(named_struct('item_id', 1L, 'quantity', 2L)) AS items"
    for order_id in (1, 2):
        publish_orders(spark.sql(heads.format(order_id)), out)
    assert {r.order_id for r in spark.read.parquet(out).collect()} == {1, 2}
