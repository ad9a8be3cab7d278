"""Tables in other formats than Parquet give the same rows."""

from __future__ import annotations

import pytest

from lastmile.operators.orders import valid_orders
from lastmile.session import run_folder
from lastmile.sources.tables import read_source, read_table, shaped, stream_source
from tests.compare import rows


def collected(df):
    return rows(tuple(r) for r in df.collect())


@pytest.mark.parametrize("source", ["json", "orc"])
@pytest.mark.parametrize("name", ["order_feed", "item_master", "status_feed"])
def test_formats_give_equal_rows_in_batch_and_stream(spark, data_dir, source, name):
    path = f"{run_folder(spark, 'test-formats')}/{name}"
    table = read_table(spark, f"{data_dir}/odd", name)
    micros = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"} if source == "json" else {}
    table.write.format(source).options(**micros).save(path)
    expected = collected(table)
    assert collected(read_source(spark, name, source, path)) == expected
    view = f"streamed_{name}_{source}"
    stream_source(spark, name, source, path).writeStream.format("memory").queryName(view).trigger(availableNow=True).start().awaitTermination()
    assert collected(spark.table(view)) == expected


def test_topic_records_become_feed_rows(spark, data_dir):
    feed = read_table(spark, f"{data_dir}/odd", "order_feed")
    # The columns that a topic has in Spark, made from the feed.
    topic = feed.selectExpr("msg_key AS key", "msg_value AS value", "'orders' AS topic", "msg_partition AS partition",
                            "msg_offset AS offset", "msg_ts AS timestamp", "0 AS timestampType")
    assert collected(valid_orders(shaped(topic, "order_feed"))) == collected(valid_orders(feed))
