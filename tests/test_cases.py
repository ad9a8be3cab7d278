"""Hand-made cases for decoding, parcels, tracking numbers and statuses.

All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lastmile.operators import orders, parcels, statuses, tracking
from lastmile.schemas import CARRIER_REPLIES, ITEM_MASTER, ORDER_FEED, STATUS_FEED

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, 12, 0, tzinfo=UTC)

# Made-up order messages: ordinary, repeated item, unknown item, all unknown,
# no lines, the documented shape with a quoted id, a bad time, broken JSON,
# invalid UTF-8, a null value, a non-object and an impossible date.
MESSAGES = [
    b'{"order_id":1,"zipcode":"4821KK","item_id":[{"item_id":1,"quantity":2},{"item_id":2,"quantity":1}],"timestamp":"2024-01-01T12:00:00"}',
    b'{"order_id":2,"zipcode":"0007BB","item_id":[{"item_id":0,"quantity":1},{"item_id":0,"quantity":3}],"timestamp":"2024-01-01T12:00:01.123456"}',
    b'{"order_id":3,"zipcode":"9999ZZ","item_id":[{"item_id":2,"quantity":3},{"item_id":10,"quantity":1}],"timestamp":"2024-01-01T12:00:02"}',
    b'{"order_id":4,"zipcode":"0420CC","item_id":[{"item_id":11,"quantity":2}],"timestamp":"2024-01-01T12:00:03"}',
    b'{"order_id":5,"zipcode":"5555DD","item_id":[],"timestamp":"2024-01-01T12:00:04"}',
    b'{"order_id":"6","zipcode":"6666EE","items":[{"item_id":1,"quantity":1}],"timestamp":"2024-01-01T12:00:05Z"}',
    b'{"order_id":7,"zipcode":"7777FF","item_id":[{"item_id":1,"quantity":1}],"timestamp":"nope"}',
    b'{"order_id":8,',
    b'\xff\xfe{"order_id":9}',
    None,
    b'[1, 2, 3]',
    b'{"order_id":10,"item_id":null,"timestamp":"2024-02-30T00:00:00"}',
    b'{"order_id":11,"item_id":[{"item_id":"1","quantity":1}],"timestamp":"2024-01-01T12:00:06Z"}',
    b'{"order_id":12,"item_id":"abc","timestamp":"2024-01-01T12:00:07"}',
    b'{"order_id":13.0,"item_id":[],"timestamp":"2024-01-01T12:00:08"}',
    b"{'order_id': 14, 'timestamp': '2024-01-01T12:00:09'}",
]

ITEMS = [(0, 25, 20, 15, 1, 100), (1, 30, 24, 19, 4, 199), (2, 26, 22, 16, 2, 150)]


def feed(spark):
    rows = [(0, i, T0 + dt.timedelta(seconds=i), None, m) for i, m in enumerate(MESSAGES)]
    return spark.createDataFrame(rows, ORDER_FEED)


def test_decode_accepts_exactly_the_valid_shapes(spark):
    got = {r.order_id: r for r in orders.order_decode(feed(spark)).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert got[2].order_ts == dt.datetime(2024, 1, 1, 12, 0, 1, 123456)
    assert [tuple(x) for x in got[1].items] == [(1, 2), (2, 1)]
    assert got[5].items == []


def test_every_record_is_archived_with_a_reason_or_typed_columns(spark):
    decoded = orders.decode_orders(feed(spark)).collect()
    assert len(decoded) == len(MESSAGES)
    for r in decoded:
        assert (r.reject_reason is None) == r.valid
        if not r.valid:
            assert r.order_id is None and r.order_ts is None and r.line_count is None
    bad_utf8 = [r for r in decoded if r.msg_offset == 8][0]
    assert bad_utf8.raw_json is None


def test_parcel_totals_follow_the_catalogue(spark):
    items = spark.createDataFrame(ITEMS, ITEM_MASTER)
    got = {r.order_id: (r.total_dimensions, r.total_weight, r.total_cost)
           for r in parcels.parcels(feed(spark), items).collect()}
    assert got == {1: (36512, 10, 548), 2: (30000, 4, 400), 3: (27456, 6, 450), 4: (None, None, None)}


def test_parcel_message_drops_null_fields_and_cuts_milliseconds(spark):
    items = spark.createDataFrame(ITEMS, ITEM_MASTER)
    msgs = {r.key: r.value for r in parcels.parcel_encode(parcels.parcels(feed(spark), items)).collect()}
    assert msgs["2"] == ('{"order_id":2,"zipcode":"0007BB","dimensions":30000,"weight":4,'
                         '"creation_date":"2024-01-01T12:00:01.123Z"}')
    assert msgs["4"] == '{"order_id":4,"zipcode":"0420CC","creation_date":"2024-01-01T12:00:03.000Z"}'


def test_bulk_quantities_do_not_overflow(spark):
    rows = [(0, 0, T0, None, b'{"order_id":1,"item_id":[{"item_id":1,"quantity":900000}],'
                                 b'"timestamp":"2024-01-01T12:00:00"}')]
    items = spark.createDataFrame([(1, 30, 24, 2000, 4, 199)], ITEM_MASTER)
    got = parcels.parcels(spark.createDataFrame(rows, ORDER_FEED), items).first()
    assert got.total_dimensions == 30 * 24 * 2000 * 900000


def test_tracking_numbers_start_at_two_and_skip_numbered_orders(spark):
    valid = orders.valid_orders(feed(spark))
    first = {r.order_id: r.tracking_number for r in tracking.tracking_assign(valid).collect()}
    assert first == {1: "JVLG0000000002", 2: "JVLG0000000003", 3: "JVLG0000000004", 4: "JVLG0000000005"}
    ledger = spark.createDataFrame([(o, t) for o, t in first.items()], "order_id bigint, tracking_number string")
    extra = [(0, 99, T0, None, b'{"order_id":99,"item_id":[{"item_id":1,"quantity":1}],'
                                 b'"timestamp":"2024-01-02T00:00:00"}')]
    more = orders.valid_orders(feed(spark).unionByName(spark.createDataFrame(extra, ORDER_FEED)))
    again = tracking.tracking_assign(more, ledger).collect()
    assert [(r.order_id, r.tracking_number) for r in again] == [(99, "JVLG0000000006")]


def test_tracking_numbers_are_consecutive_under_any_partitioning(spark):
    rows = [(i, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=i % 97), 1) for i in range(5000)]
    df = spark.createDataFrame(rows, "order_id bigint, order_ts timestamp, line_count int")
    for parts in (1, 7, 31):
        got = tracking.tracking_assign(df.repartition(parts)).collect()
        numbers = sorted(int(r.tracking_number[4:]) for r in got)
        assert numbers == list(range(2, 5002))


def test_first_status_is_final_and_ledger_takes_the_latest(spark):
    # Made-up status posts in arrival order.
    bodies = [
        (1, '{"order_id": 1, "tracking_number": "JVLG0000000002", "status": "delivered", "status_time": "2024-01-01T12:10:00"}'),
        (2, '{"order_id": 2, "tracking_number": "JVLG0000000003", "status": "not_delivered", "status_time": "2024-01-01T12:12:00"}'),
        (3, '{"order_id": "2", "tracking_number": "JVLG0000000003", "status": "delivered", "status_time": "2024-01-01T12:11:00"}'),
        (4, '{"order_id": 99, "tracking_number": "JVLG0000000099", "status": "cancelled", "status_time": "2024-01-01T12:13:00"}'),
        (5, '{"order_id": 3, "tracking_number": "JVLG0000000004", "status": "x", "status_time": 1704110400}'),
        (6, '{"order_id": 3, "tracking_number": "JVLG0000000004", "status": "' + "y" * 21 + '", "status_time": "2024-01-01T12:14:00"}'),
    ]
    posted = spark.createDataFrame([(i, T0 + dt.timedelta(minutes=i), "/send-status", b) for i, b in bodies],
                                   STATUS_FEED)
    checked = {r.recv_id: r for r in statuses.status_validate(posted).collect()}
    assert checked[3].order_id == 2 and checked[3].reject_reason is None
    assert checked[5].reject_reason is not None and checked[6].reject_reason is not None
    events = statuses.accepted_statuses(posted)
    report_orders = spark.createDataFrame([(1,), (2,), (3,), (4,)], "order_id bigint")
    merged = {r.order_id: r.status for r in statuses.status_merge(report_orders, events).collect()}
    assert merged == {1: "delivered", 2: "not_delivered", 3: None, 4: None}
    ledger = spark.createDataFrame([(10, 1, "JVLG0000000002"), (11, 2, "JVLG0000000003"),
                                    (12, 3, "JVLG0000000004"), (13, 4, "JVLG0000000005")],
                                   "reply_id bigint, order_id bigint, tracking_number string")
    updated = {r.order_id: (r.status, r.changed) for r in statuses.ledger_status_update(ledger, events).collect()}
    assert updated == {1: ("delivered", True), 2: ("delivered", True), 3: (None, False), 4: (None, False)}


def test_accepted_replies_need_integer_ids_and_string_numbers(spark):
    # Made-up carrier replies.
    replies = spark.createDataFrame([
        (1, T0, "1", 200, '{"order_id": 1, "tracking_number": "JVLG0000000002"}', None, 5),
        (2, T0, "2", 200, '{"order_id": "2", "tracking_number": "JVLG0000000003"}', None, 5),
        (3, T0, "3", 500, "<html>oops</html>", None, 5),
        (4, T0, "4", None, None, "read timed out", None),
        (5, T0, " 5 ", 200, '{"order_id": 5, "tracking_number": 7}', None, 5),
    ], CARRIER_REPLIES)
    assert [r.reply_id for r in tracking.accepted_responses(replies).collect()] == [1]
    refs = {r.reply_id: (r.order_id, r.valid) for r in tracking.tracking_request_validate(replies).collect()}
    assert refs[5] == (5, True)


def test_reject_reason_counts_cover_every_rejected_record(spark, data_dir):
    from lastmile.plans import queries

    folder = f"{data_dir}/odd"
    per_reason = queries.order_reject_reasons(spark, folder).agg(F.sum("n")).first()[0]
    decoded = orders.decode_orders(spark.read.parquet(f"{folder}/order_feed.parquet"))
    assert per_reason == decoded.where(F.col("reject_reason").isNotNull()).count()
    status_total = queries.status_reject_reasons(spark, folder).agg(F.sum("n")).first()[0]
    checked = statuses.status_validate(spark.read.parquet(f"{folder}/status_feed.parquet"))
    assert status_total == checked.where(F.col("reject_reason").isNotNull()).count()


def test_tracking_gaps_match_a_brute_force_scan(spark, data_dir):
    from lastmile.plans import queries

    for folder in (f"{data_dir}/sf0.001", f"{data_dir}/odd"):
        got = sorted(tuple(r) for r in queries.tracking_gaps(spark, folder).collect())
        numbers = sorted({int(t[4:]) for t in queries.accepted_responses(spark, folder).toPandas().tracking_number
                          if len(t) == 14 and t.startswith("JVLG") and t[4:].isdigit()})
        want = [(f"JVLG{a + 1:010d}", f"JVLG{b - 1:010d}", b - a - 1)
                for a, b in zip(numbers, numbers[1:]) if b - a > 1]
        assert got == want


def test_tracking_gaps_on_a_made_up_ledger(spark):
    # Made-up ledger: 2-4 assigned, 5-6 missing, 7 assigned twice, 8 missing, 9 assigned,
    # plus a malformed number that is ignored.
    ledger = spark.createDataFrame(
        [(1, "JVLG0000000002"), (2, "JVLG0000000003"), (3, "JVLG0000000004"), (4, "JVLG0000000007"),
         (5, "JVLG0000000007"), (6, "JVLG0000000009"), (7, "JVLG12")],
        "order_id bigint, tracking_number string")
    got = sorted(tuple(r) for r in tracking.tracking_gaps(ledger).collect())
    assert got == [("JVLG0000000005", "JVLG0000000006", 2), ("JVLG0000000008", "JVLG0000000008", 1)]


def test_text_behind_a_message_and_null_lines_are_rejected(spark):
    head, tail = '{"order_id":1,"zipcode":"4821KK","item_id":', ',"timestamp":"2024-01-01T12:00:00"}'
    line = '[{"item_id":1,"quantity":2}]'
    bad = [f"{head}{line}{tail}{more}" for more in (" trailing", "{}", "}", "] x", ',{"order_id":2}', ',"v":{}')] + [
        f"{head}{items}{tail}" for items in ("[null]", "[null, null]", '[{"item_id":1,"quantity":2},null]')]
    good = [f"{head}{line}{tail}", f" {head}{line}{tail} \n", f'{head}[]{tail[:-1]},"more":{{"x":{{"y":"}} }}"}}}}}}']
    table = spark.createDataFrame([(0, k, T0, None, m.encode()) for k, m in enumerate(bad + good)], ORDER_FEED)
    assert sorted(r.msg_offset for r in orders.order_decode(table).collect()) == [len(bad), len(bad) + 1, len(bad) + 2]

    status = '{"order_id":1,"tracking_number":"JVLG0000000002","status":"delivered","status_time":"2024-01-01T12:00:00"}'
    posts = spark.createDataFrame([(k, T0, "/send-status", status + more) for k, more in enumerate(("", "\n", " x", status))], STATUS_FEED)
    assert sorted(r.recv_id for r in statuses.accepted_statuses(posts).collect()) == [0, 1]
    reply = '{"order_id":1,"tracking_number":"JVLG0000000002"}'
    replies = spark.createDataFrame([(k, T0, "1", 200, reply + more, None, 5) for k, more in enumerate(("", " ", "<html>", reply))], CARRIER_REPLIES)
    assert sorted(r.reply_id for r in tracking.accepted_responses(replies).collect()) == [0, 1]
