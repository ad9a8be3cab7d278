"""Jobs decode each record once, also to tell rejected ones apart."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.readwriter import DataFrameWriter

from lastmile.operators.parcels import PARCEL_KEY
from lastmile.plans import jobs, messages, queries
from lastmile.plans.dispatch import dispatch_parcels


def parses(df: DataFrame) -> int:
    """How often the plan of ``df`` names the JSON parser; decoding a record once names it twice."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")


@pytest.fixture
def written(monkeypatch):
    """JSON parses in the plan of each table written during a test, by the table's name."""
    found, write = {}, DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        found[path.rstrip("/").rsplit("/", 1)[-1]] = parses(self._df)
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    return found


def test_parcel_batch_decodes_rejected_orders_once(spark, data_dir, written, tmp_path):
    jobs.run_parcel_batch(spark, f"{data_dir}/odd", str(tmp_path))
    assert written["quarantine"] <= 2 and written["parcels"] <= 2
    assert spark.read.parquet(f"{tmp_path}/quarantine").where("reject_reason IS NOT NULL").count() > 0


def test_status_ingest_reads_rejected_posts_once(spark, data_dir, written, tmp_path):
    jobs.status_ingest_batch(spark.read.parquet(f"{data_dir}/odd/status_feed.parquet"), str(tmp_path), 0)
    assert max(written.values()) <= 2
    assert spark.read.parquet(f"{tmp_path}/quarantine").where("reject_reason IS NOT NULL").count() > 0


def test_reject_reasons_decode_each_record_once(spark, data_dir):
    assert parses(queries.order_reject_reasons(spark, f"{data_dir}/odd")) <= 2
    assert parses(queries.status_reject_reasons(spark, f"{data_dir}/odd")) <= 2


def test_repair_decodes_remaining_rejects_once(spark, data_dir, written, tmp_path):
    messages.send_repaired_orders(spark, f"{data_dir}/odd", str(tmp_path))
    assert written["quarantine"] <= 2 and written["messages"] <= 2
    assert spark.read.parquet(f"{tmp_path}/quarantine").where("reject_reason IS NOT NULL").count() > 0


def test_dispatch_decodes_archived_orders_once(spark, data_dir, written, tmp_path):
    folder = f"{data_dir}/odd"
    reply = "200 AS status_code", """concat('{"order_id":', order_id, ',"tracking_number":"JVLG0000000002"}') AS body""", "CAST(null AS string) AS error"  # made up for the test
    dispatch_parcels(queries.parcel_totals(spark, folder), queries.order_decode(spark, folder),
                     lambda parcels: parcels.selectExpr(*PARCEL_KEY, *reply), str(tmp_path))
    assert written["order_tracking"] == 2 and written["unmatched"] == 0
    assert spark.read.parquet(f"{tmp_path}/unmatched").isEmpty() and not spark.read.parquet(f"{tmp_path}/ledger").isEmpty()
