"""Text rules at line breaks, times in other zones, nested order lines, and the console tap."""

from __future__ import annotations

from pyspark.sql import functions as F

from lastmile.functions import text, time
from lastmile.operators.orders import order_decode
from lastmile.schemas import ORDER_FEED
from lastmile.streaming.parcels import console_tap


def test_a_trailing_line_break_is_no_part_of_a_number(spark):
    row = spark.range(1).select(text.signed_long(F.lit("12\n")).alias("n"), text.is_zipcode(F.lit("0420CC\n")).alias("z"),
                                text.tracking_value(F.lit("JVLG0000000001\n")).alias("t"),
                                time.parse_wire_time(F.lit("2024-03-01T12:00:00\n")).alias("ts")).first()
    assert (row.n, row.z, row.t, row.ts) == (None, False, None, None)


def test_utc_reading_in_the_repeated_hour_of_autumn(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        at = F.timestamp_micros(F.lit(1_729_992_600_123_456))  # 2024-10-27 01:30:00.123456 UTC
        row = spark.range(1).select(time.format_utc(at, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("s"), time.utc_hour(at).alias("h")).first()
        assert (row.s, row.h) == ("2024-10-27 01:30:00.123456", 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_nested_object_does_not_vouch_for_a_quoted_item(spark):
    # Made-up messages: the first line's item id is quoted, but an object inside it has an integer one.
    line = '{"order_id": 1, "item_id": [{"item_id": %s, "x": {"item_id": 2, "z": 1}, "quantity": 1}], "timestamp": "2024-03-01T12:00:00"}'
    rows = [(0, k, None, None, bytearray((line % v).encode())) for k, v in enumerate(('"3"', "3"))]
    feed = spark.createDataFrame(rows, ORDER_FEED).withColumn("msg_ts", F.current_timestamp())
    assert [r.msg_offset for r in order_decode(feed).collect()] == [1]


def test_tap_prints_every_message(spark, capsys):
    console_tap(spark.range(1500), 0)
    assert len(capsys.readouterr().out.splitlines()) == 1500
