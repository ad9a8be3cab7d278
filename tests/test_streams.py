"""Streaming behaviour: watermark emission across restarts and replayed
micro-batches. All order messages here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from lastmile.plans.refresh import read_report
from lastmile.schemas import ITEM_MASTER, ORDER_FEED
from lastmile.session import run_folder
from lastmile.sources.tables import children
from lastmile.streaming.jobs import refresh_from_streams, report_batch
from lastmile.streaming.parcels import flush_parcels, start_parcel_stream
from lastmile.streaming.runner import fan_out, run_to_end, start

UTC = dt.timezone.utc


def message(order_id: int, minute: int) -> bytes:
    return json.dumps({"order_id": order_id, "zipcode": "1234AA",
                       "item_id": [{"item_id": 1, "quantity": 1}],
                       "timestamp": f"2024-01-01T12:{minute:02d}:00"}).encode()


def test_watermark_holds_groups_across_three_runs(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, out = f"{work}/input", f"{work}/stream"
    items = spark.createDataFrame([(1, 30, 24, 19, 4, 199)], ITEM_MASTER)
    runs = [[("a", 1, 0), ("b", 2, 1)], [("c", 3, 2)], [("x", 4, 0), ("b", 2, 1), ("d", 5, 10)]]
    emitted, dropped = [], []
    offset = 0
    for run in runs:
        rows = []
        for _, order_id, minute in run:
            rows.append((0, offset, dt.datetime(2024, 1, 1, 13, offset, tzinfo=UTC), None, message(order_id, minute)))
            offset += 1
        spark.createDataFrame(rows, ORDER_FEED).write.mode("append").parquet(source)
        stream = spark.readStream.schema(ORDER_FEED).parquet(source)
        dropped.append(run_to_end(*start_parcel_stream(spark, stream, items, out))["rows_dropped_by_watermark"])
        got = spark.read.parquet(f"{out}/messages").select("key", "value").collect()
        emitted.append(sorted((r.key, json.loads(r.value)["dimensions"]) for r in got))
    volume = 30 * 24 * 19
    assert emitted[0] == []
    assert emitted[1] == [("1", volume)]
    assert emitted[2] == [("1", volume), ("2", 2 * volume), ("3", volume)]
    assert dropped == [0, 0, 1]


def test_replayed_report_batch_changes_nothing(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    from lastmile.streaming.jobs import _envelope

    union = (_envelope(spark.read.parquet(f"{folder}/order_feed.parquet"), "order_feed")
             .unionByName(_envelope(spark.read.parquet(f"{folder}/carrier_replies.parquet"), "carrier_replies"))
             .unionByName(_envelope(spark.read.parquet(f"{folder}/status_feed.parquet"), "status_feed")))
    first_half = union.where(F.coalesce("msg_ts", "sent_at", "received_at") < F.lit("2024-04-15"))
    report_batch(first_half, work, 0)
    after_first = sorted(tuple(r) for r in read_report(spark, f"{work}/report").collect())
    report_batch(first_half, work, 0)
    assert sorted(tuple(r) for r in read_report(spark, f"{work}/report").collect()) == after_first


def test_dedup_drops_resends_from_later_batches(spark):
    from lastmile.streaming.jobs import first_copies, write_new_copies

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = f"{work}/input"
    runs = [[message(1, 0), message(2, 1), message(1, 0)], [message(1, 0), message(3, 2)]]
    offset, emitted = 0, []
    for run in runs:
        rows = []
        for value in run:
            rows.append((0, offset, dt.datetime(2024, 1, 1, 13, offset, tzinfo=UTC), None, value))
            offset += 1
        spark.createDataFrame(rows, ORDER_FEED).write.mode("append").parquet(source)
        stream = spark.readStream.schema(ORDER_FEED).parquet(source)
        run_to_end(start(first_copies(stream), lambda df, bid: write_new_copies(df, work, bid),
                         f"{work}/checkpoint", "update"))
        got = spark.read.parquet(f"{work}/rows").collect()
        emitted.append(sorted((r.order_id, r.msg_offset) for r in got))
    assert emitted[0] == [(1, 0), (2, 1)]
    assert emitted[1] == [(1, 0), (2, 1), (3, 4)]


def test_catalogue_edits_show_in_the_next_batch(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, out, catalogue = f"{work}/input", f"{work}/stream", f"{work}/items"
    spark.createDataFrame([(1, 30, 24, 19, 4, 199)], ITEM_MASTER).write.parquet(catalogue)

    def run(orders, height):
        spark.createDataFrame([(1, height, 24, 19, 4, 199)], ITEM_MASTER).write.mode(
            "overwrite").parquet(catalogue)
        rows = [(0, offset, dt.datetime(2024, 1, 1, 13, offset, tzinfo=UTC), None, message(o, m))
                for offset, (o, m) in orders]
        spark.createDataFrame(rows, ORDER_FEED).write.mode("append").parquet(source)
        stream = spark.readStream.schema(ORDER_FEED).parquet(source)
        run_to_end(*start_parcel_stream(
            spark, stream, lambda: spark.read.schema(ITEM_MASTER).parquet(catalogue), out))
        return {r.key: json.loads(r.value)["dimensions"]
                for r in spark.read.parquet(f"{out}/messages").collect()}

    # Order 100 closes in the first run; order 102 closes only in the second,
    # after the catalogue changed, and is measured with the new heights.
    assert run([(0, (100, 0)), (1, (102, 5))], 30) == {"100": 30 * 24 * 19}
    assert run([(2, (101, 20))], 10) == {"100": 30 * 24 * 19, "102": 10 * 24 * 19}


def test_held_parcels_are_flushed_once(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, out = f"{work}/input", f"{work}/stream"
    items = spark.createDataFrame([(1, 30, 24, 19, 4, 199)], ITEM_MASTER)
    keys = lambda: sorted(r.key for r in spark.read.parquet(f"{out}/messages").collect())

    def run(first_offset, orders):
        rows = [(0, first_offset + k, dt.datetime(2024, 1, 1, 13, first_offset + k, tzinfo=UTC), None, message(o, m)) for k, (o, m) in enumerate(orders)]
        spark.createDataFrame(rows, ORDER_FEED).write.mode("append").parquet(source)
        run_to_end(*start_parcel_stream(spark, spark.readStream.schema(ORDER_FEED).parquet(source), items, out))

    run(0, [(1, 0), (2, 5), (3, 6)])
    assert keys() == ["1"]
    for _ in range(2):
        assert sorted(r.key for r in flush_parcels(spark, items, out).collect()) == ["2", "3"]
        assert keys() == ["1", "2", "3"]
    run(3, [(4, 20), (5, 30)])
    assert keys() == ["1", "2", "3", "4"]


def test_finished_sinks_are_left_out_when_a_batch_runs_again(spark):
    marks, got, broken = tempfile.mkdtemp(prefix="run-", dir="/tmp"), [], [True]

    def second(df, batch_id):
        if broken.pop():
            raise OSError("made-up failure")
        got.append(("second", batch_id))

    send = fan_out({"first": lambda df, batch_id: got.append(("first", batch_id)), "second": second}, marks)
    with pytest.raises(OSError):
        send(spark.range(3), 0)
    broken.append(False)
    send(spark.range(3), 0)
    broken.append(False)
    send(spark.range(3), 1)
    assert got == [("first", 0), ("second", 0), ("first", 1), ("second", 1)]


def test_counts_cover_more_batches_than_a_query_remembers(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        for minute in (50, 1, 2, 3, 4):  # the second still counts, as the watermark takes a batch to move
            spark.createDataFrame([(dt.datetime(2024, 1, 1, 12, minute, tzinfo=UTC),)], "at timestamp").coalesce(1).write.mode("append").parquet(f"{work}/in")
            stream = spark.readStream.schema("at timestamp").option("maxFilesPerTrigger", 1).parquet(f"{work}/in")
        counts = stream.observe("read", F.count(F.lit(1)).alias("rows_read")).withWatermark("at", "1 minute").groupBy("at").count()
        totals = run_to_end(start(counts, lambda df, batch_id: df.count(), f"{work}/checkpoint"))
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert totals == {"rows_dropped_by_watermark": 3, "rows_read": 5}


def test_the_streamed_report_caches_no_batch_and_leaves_no_staged_rows(spark, data_dir, monkeypatch):
    def persist(self, *args):
        raise AssertionError("a cached partition holds a whole split of the logs, unpacked")

    monkeypatch.setattr(type(spark.range(1)), "persist", persist)
    out = run_folder(spark, "test-staged")
    run_to_end(refresh_from_streams(spark, f"{data_dir}/sf0.001", out))
    assert read_report(spark, f"{out}/report").count() > 1000
    assert children(spark, f"{out}/staged") == []
