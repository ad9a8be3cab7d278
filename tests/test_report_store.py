"""Versions of the reporting table: what a refresh reads, and what readers see. All orders are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lastmile.plans import jobs, queries
from lastmile.plans.refresh import Logs, merge_increment, read_report, refresh_report
from lastmile.plans.report_store import REPORT_SCHEMA, current_version, publish
from lastmile.schemas import REPORT_COLUMNS, TABLE_SCHEMAS
from lastmile.session import run_folder
from tests.compare import rows

UTC = dt.timezone.utc
RECORDS = ("msg_partition int, msg_offset bigint, msg_ts timestamp, order_id bigint, zipcode string, "
           "items array<struct<item_id:int,quantity:int>>, order_ts timestamp, line_count int")
LEDGER = "reply_id bigint, sent_at timestamp, order_id bigint, tracking_number string"
EVENTS = "recv_id bigint, received_at timestamp, order_id bigint, tracking_number string, status string, status_date timestamp"


def day(k):
    return dt.datetime(2024, 1, 1, 12, tzinfo=UTC) + dt.timedelta(days=k)


@pytest.fixture
def report(spark):
    """Ten days with ten orders each."""
    path = f"{run_folder(spark, 'test-store')}/report"
    records = spark.createDataFrame([(0, k, day(k // 10), k, "1234AA", [], day(k // 10), 0) for k in range(100)], RECORDS)
    nothing = spark.createDataFrame([], LEDGER), spark.createDataFrame([], EVENTS)
    assert merge_increment(records, nothing[0], nothing[0], nothing[1], nothing[1], current_version(spark, path)) == (100, 10)
    return path


def test_a_small_refresh_reads_and_writes_only_the_dates_it_touches(spark, report):
    held = current_version(spark, report)
    opened = []
    held.read = lambda dates=None, read=held.read: (opened.append(sorted(dates)), read(dates))[1]
    ledger = spark.createDataFrame([(1, day(20), 42, "JVLG0000000002"), (2, day(20), 999, "JVLG0000000003")], LEDGER)
    events = spark.createDataFrame([], EVENTS)
    assert merge_increment(spark.createDataFrame([], RECORDS), ledger, ledger, events, events, held) == (0, 1)
    assert opened == [[day(4).date()]] * 2
    new = current_version(spark, report)
    assert [d for d in new.parts if new.parts[d] != held.parts[d]] == [day(4).date()]
    assert [(r.order_id, r.change) for r in new.changes().collect()] == [(42, "update")]
    assert read_report(spark, report).where("tracking_number IS NOT NULL").count() == 1 and read_report(spark, report).count() == 100


def test_readers_see_complete_versions_alone(spark, report):
    held, before = current_version(spark, report), rows(read_report(spark, report).collect())
    cut_short = spark.createDataFrame([("orders", None, "orders/none")], "kind string, order_date date, part string")
    cut_short.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{report}/versions/v=7")
    assert rows(read_report(spark, report).collect()) == before
    one = held.read().where("order_id = 5").withColumn("status", F.lit("delivered")).persist()
    none = spark.createDataFrame([], REPORT_SCHEMA)
    publish(held, none, one, [day(0).date()])
    with pytest.raises(AnalysisException):  # another writer that started from the same version
        publish(held, none, one, [day(0).date()])
    assert read_report(spark, report).where("status = 'delivered'").count() == 1


def test_changes_in_order_end_with_the_report(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    changes = jobs.report_change_job(spark, folder).persist()
    last = changes.groupBy("order_id").agg(F.max_by(F.struct(*REPORT_COLUMNS[1:]), "round").alias("row")).select("order_id", "row.*")
    assert rows(last.collect()) == rows(queries.analytics_report(spark, folder).collect())
    assert changes.groupBy("order_id").agg(F.count_if(F.col("change") == "insert").alias("n")).where("n <> 1").isEmpty()
    assert changes.where("change = 'update'").count() > 0


def test_a_version_computes_its_rows_once(spark, report):
    held, seen = current_version(spark, report), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    one = held.read([day(0).date()]).where("order_id = 5").mapInPandas(counted, REPORT_SCHEMA)
    publish(held, spark.createDataFrame([], REPORT_SCHEMA), one, [day(0).date()])
    assert seen.value == 1


def test_a_window_that_lies_in_one_file_is_parsed_in_shares(spark):
    out = run_folder(spark, "test-shares")
    message = F.format_string('{"order_id": %d, "zipcode": "1234AA", "item_id": [], "timestamp": "2024-01-01T00:00:00"}', "id")
    feed = spark.range(0, 8000, 1, 8).select(
        F.lit(0).alias("msg_partition"), F.col("id").alias("msg_offset"), F.timestamp_seconds("id").alias("msg_ts"),
        F.lit(None).cast("binary").alias("msg_key"), F.encode(message, "UTF-8").alias("msg_value"))
    nothing = [spark.createDataFrame([], TABLE_SCHEMAS[name]) for name in ("carrier_replies", "status_feed")]
    result = refresh_report(spark, Logs(feed, *nothing), f"{out}/report", f"{out}/cursors", upto=dt.datetime.fromtimestamp(999, UTC))
    assert (result.orders_read, result.inserted) == (1000, 1000)
    assert spark.read.parquet(f"{out}/order_log").select(F.input_file_name()).distinct().count() > 1
