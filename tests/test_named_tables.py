"""The ledger and the order table under their names in the catalogue."""

from __future__ import annotations

from lastmile.plans.named_tables import create_order_table, insert_orders, update_ledger
from lastmile.session import run_folder

ORDERS = """SELECT int(0) AS msg_partition, bigint(at) AS msg_offset, timestamp_seconds(at) AS msg_ts, bigint(id) AS order_id,
    zip AS zipcode, array(named_struct('item_id', 1, 'quantity', 2)) AS items, timestamp'2024-03-01' AS order_ts, 1 AS line_count
    FROM VALUES {0} AS t(at, id, zip)"""


def events(spark, *rows):
    return spark.sql("SELECT bigint(n) AS recv_id, timestamp_seconds(n) AS received_at, bigint(id) AS order_id, 'JVLG0000000002' AS tracking_number, "
                     f"status, timestamp_seconds(n) AS status_date FROM VALUES {', '.join(map(str, rows))} AS t(n, id, status)")


def test_ledger_takes_later_statuses_and_keeps_the_others(spark):
    path = run_folder(spark, "test-ledger")
    ledger = spark.sql("SELECT bigint(id) AS reply_id, bigint(id % 3) AS order_id, concat('JVLG000000000', id) AS tracking_number FROM range(2, 6)")
    _, changed = update_ledger(ledger, events(spark, (1, 2, "sent"), (2, 2, "delivered"), (3, 7, "sent")), path, "test_ledger")
    assert changed == 2  # both rows of order 2
    _, changed = update_ledger(spark.table("test_ledger"), events(spark, (4, 0, "sent"), (5, 2, "delivered")), path, "test_ledger")
    assert changed == 1
    assert {(r.reply_id, r.status) for r in spark.sql("SELECT * FROM test_ledger").collect()} == {
        (2, "delivered"), (3, "sent"), (4, None), (5, "delivered")}
    spark.sql("DROP VIEW test_ledger")


def test_orders_are_inserted_once_and_repeats_are_kept_apart(spark):
    path, table = run_folder(spark, "test-orders"), "test_orders"
    first = spark.sql(ORDERS.format("(1, 10, 'a'), (2, 10, 'b'), (3, 11, 'c')"))
    second = spark.sql(ORDERS.format("(4, 11, 'd'), (5, 12, 'e'), (6, 12, 'f')"))
    for _ in range(2):  # the second time changes nothing
        create_order_table(spark, table, path)
        assert insert_orders(first, table, "1") == 1
        assert insert_orders(second, table, "2") == 2
        assert {(r.order_id, r.zipcode, r.items) for r in spark.sql(f"SELECT * FROM {table}").collect()} == {
            (i, z, '[{"item_id":1,"quantity":2}]') for i, z in ((10, "a"), (11, "c"), (12, "e"))}
        assert spark.table(table).count() == 3
        assert sorted((r.msg_offset, r.reason) for r in spark.table(f"{table}_repeats").collect()) == [
            (2, "repeated in sync"), (4, "already in table"), (6, "repeated in sync")]
    for name in (table, f"{table}_repeats"):
        spark.sql(f"DROP TABLE {name}")
