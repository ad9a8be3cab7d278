"""Jobs that run again: nothing is sent, posted or counted twice, and late files still count."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lastmile.operators.dispatch import carrier_dispatch
from lastmile.operators.orders import valid_orders
from lastmile.operators.parcels import parcels
from lastmile.operators.sequence import numbered_within
from lastmile.operators.tracking import accepted_responses
from lastmile.plans import catalogue_change, messages, queries
from lastmile.plans.dispatch import dispatch_parcels, posting_to, retry_requests
from lastmile.plans.refresh import read_report
from lastmile.session import run_folder
from lastmile.sources.tables import path_kind, read_table
from lastmile.streaming.jobs import refresh_from_streams
from lastmile.streaming.runner import run_to_end
from tests.compare import rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("send", [messages.send_missed_parcels, messages.send_repaired_orders])
def test_messages_are_sent_once(spark, folder, send):
    out = run_folder(spark, "test-messages")
    send(spark, folder, out)
    first = spark.read.parquet(f"{out}/messages").count()
    send(spark, folder, out)
    assert spark.read.parquet(f"{out}/messages").count() == first > 0


def test_repaired_orders_decode(spark, folder):
    sent = messages.order_repair_job(spark, folder).withColumn("msg_value", F.col("value").cast("binary")).withColumn("msg_ts", F.current_timestamp())
    assert valid_orders(sent).count() == sent.count()


def test_each_parcel_is_posted_once(spark, folder):
    posts = spark.sparkContext.accumulator(0)

    def send(waiting):
        def answer(batches):
            for b in batches:
                posts.add(len(b))
                b["status_code"], b["error"] = 200, None
                # Made-up replies; orders divisible by seven get an unreadable one.
                b["body"] = [f'{{"order_id": {o}, "tracking_number": "T{o}"}}' if o % 7 else "busy" for o in b.order_id]
                yield b[["order_id", "zipcode", "order_ts", "status_code", "body", "error"]]
        return waiting.select("order_id", "zipcode", "order_ts").mapInPandas(
            answer, "order_id bigint, zipcode string, order_ts timestamp, status_code int, body string, error string")

    out, orders = run_folder(spark, "test-dispatch"), queries.order_decode(spark, folder)
    totals = queries.parcel_totals(spark, folder).persist()
    dispatch_parcels(totals.where("order_id % 2 = 0"), orders, send, out)
    for _ in range(2):
        dispatch_parcels(totals, orders, send, out)
    table = lambda name: spark.read.parquet(f"{out}/{name}")
    assert posts.value == totals.count() == table("replies").count() == table("ledger").count() + table("failures").count()
    assert table("failures").where("order_id % 7 <> 0").isEmpty() and table("unmatched").isEmpty()
    assert table("order_tracking").count() == orders.count()


def test_unreachable_carrier_gives_error_rows(spark, folder):
    few = queries.parcel_totals(spark, folder).where("order_id < 5")
    replies = posting_to("http://carrier.invalid/track")(few).collect()  # a name that never resolves
    assert len(replies) == few.count() and all(r.error and r.status_code is None for r in replies)


def test_equal_catalogues_change_no_parcel(spark, folder):
    feed, items = read_table(spark, folder, "order_feed"), read_table(spark, folder, "item_master")
    out, dearer = run_folder(spark, "test-catalogue"), items.withColumn("price", F.col("price") + 1)
    catalogue_change.store_parcels(parcels(feed, items), out)
    assert catalogue_change.correct_parcels(spark, valid_orders(feed), items, items, out).isEmpty()
    assert catalogue_change.correct_parcels(spark, valid_orders(feed), items, dearer, out).count() > 0
    stored = catalogue_change.current_parcels(spark, out)
    assert rows(stored.collect()) == rows(parcels(feed, dearer).collect())


def test_report_takes_up_files_that_land_late(spark, folder):
    tables, out = run_folder(spark, "test-logs"), run_folder(spark, "test-report")
    early = F.col("sent_at") < F.expr("timestamp'2024-04-15'")
    replies = read_table(spark, folder, "carrier_replies")
    for name in ("order_feed", "status_feed"):
        read_table(spark, folder, name).write.parquet(f"{tables}/{name}.parquet")
    for part in (replies.where(~early), replies.where(early)):  # the earlier replies land last
        part.write.mode("append").parquet(f"{tables}/carrier_replies.parquet")
        run_to_end(refresh_from_streams(spark, tables, out))
    tracked = read_report(spark, f"{out}/report").where("tracking_number IS NOT NULL").count()
    assert tracked == queries.analytics_report(spark, folder).where("tracking_number IS NOT NULL").count()
    assert spark.read.parquet(f"{out}/tracking_ledger").count() == accepted_responses(replies).count()


def test_paths_with_and_without_scheme(spark, folder):
    for prefix in ("", "file://"):
        assert path_kind(spark, f"{prefix}{folder}") == "folder"
        assert path_kind(spark, f"{prefix}{folder}/order_feed.parquet") == "file"
        assert path_kind(spark, f"{prefix}{folder}/nothing") is None


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_numbering_goes_on_across_partitions(spark, partitions):
    df = spark.sql("SELECT CASE WHEN id % 3 = 0 THEN id % 7 ELSE 3 END AS k, id AS v FROM range(200)")
    got = numbered_within(df, "k", ["v"], "v", partitions).collect()
    assert len(got) == 200
    for key in range(7):
        mine = sorted((r for r in got if r.k == key), key=lambda r: r.v)
        assert [r.seq for r in mine] == list(range(1, len(mine) + 1))
        assert [r.previous for r in mine] == [None, *[r.v for r in mine]][:len(mine)]


def test_calls_are_made_again_until_they_succeed(spark):
    messages = spark.createDataFrame([(str(k), "{}") for k in range(12)], "key string, value string")

    def carrier():
        calls: dict[str, int] = {}

        def post(key, value):  # made-up replies: some keys fail once, some always, some are refused
            calls[key] = calls.get(key, 0) + 1
            if int(key) % 4 == 1 and calls[key] == 1:
                return None, None, "made-up time-out"
            return {2: 503, 3: 422}.get(int(key) % 4, 200), str(calls[key]), None
        return post

    replies = carrier_dispatch(messages, carrier, partitions=2, wait_s=0.01).collect()
    assert sorted((int(r.order_ref), r.status_code, r.body) for r in replies) == [
        (k, [200, 200, 503, 422][k % 4], ["1", "2", "3", "1"][k % 4]) for k in range(12)]


def test_requests_are_retried_once_a_run(spark):
    # Made-up replies: order 1 succeeds at its third call, order 2 is refused at its second, order 3 never gets through.
    good = '{"order_id": 1, "tracking_number": "JVLG0000000009"}'
    first = spark.createDataFrame([(1, 500, "", None), (2, None, None, "refused"), (3, 502, "", None), (4, 404, "", None)],
                                  "order_id bigint, status_code int, body string, error string")
    answers = spark.createDataFrame([(1, 2, 503, ""), (1, 3, 200, good), (2, 2, 422, "")], "order_id bigint, call_no bigint, status_code int, body string")
    asked = []

    def call(waiting):
        asked.append(sorted(tuple(r) for r in waiting.collect()))
        return answers.join(waiting, ["order_id", "call_no"]).select("order_id", "status_code", "body", F.lit(None).cast("string").alias("error"))

    out = run_folder(spark, "test-retries")
    for _ in range(2):
        got = sorted(tuple(r) for r in retry_requests(first, call, out).collect())
        assert got == [(1, 3, 200, None, "JVLG0000000009"), (2, 2, 422, None, None), (3, 1, 502, None, None)]
    assert asked == [[(1, 2), (2, 2), (3, 2)], [(1, 3), (3, 2)], [(3, 2)], [(3, 2)]]
    assert spark.read.parquet(f"{out}/ledger").count() == 1
