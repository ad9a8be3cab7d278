"""Several writers of tracking numbers at once."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from lastmile.plans.numbering import claim_numbers, number_parcels
from lastmile.session import run_folder


def test_claims_never_overlap(spark):
    path = run_folder(spark, "test-claims")
    with ThreadPoolExecutor(8) as pool:
        sizes = [1 + i % 5 for i in range(40)]
        starts = list(pool.map(lambda n: claim_numbers(spark, path, n), sizes))
    taken = [number for start, n in zip(starts, sizes) for number in range(start + 1, start + n + 1)]
    assert sorted(taken) == list(range(2, 2 + sum(sizes)))


def test_writers_at_once_number_every_order_once(spark):
    path = run_folder(spark, "test-numbering")
    orders = spark.sql("SELECT id AS order_id, int(id % 5) AS line_count, timestamp_seconds(id) AS order_ts FROM range(300)")
    for _ in range(2):  # the second time finds every order numbered
        with ThreadPoolExecutor(3) as pool:
            list(pool.map(lambda k: number_parcels(orders.where(f"order_id % 3 = {k}"), path), range(3)))
        held = spark.read.option("recursiveFileLookup", True).parquet(f"{path}/ledger").collect()
        assert sorted(r.order_id for r in held) == [i for i in range(300) if i % 5]
        assert sorted(r.tracking_number for r in held) == [f"JVLG{n:010d}" for n in range(2, 242)]
