"""Tracking numbers for several writers at once.

Before a writer numbers its parcels, it claims as many numbers as it needs. Claims
are small files that count up, and each holds the last number taken so far. The file
of the next claim can be created only once, so of two writers one goes first and
the other starts again behind it. A writer that fails after its claim leaves its
numbers unused.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.operators.tracking import assign_numbers, last_tracking_value, parcel_orders
from lastmile.sources.tables import children, create_text, read_text

LEDGER_SCHEMA = "order_id bigint, tracking_number string"


def claim_numbers(spark: SparkSession, claims: str, n: int, last: int = 1) -> int:
    """Claim ``n`` consecutive numbers after ``last`` and after all earlier claims
    in the folder ``claims``. Returns the number before the first of them."""
    while True:
        turn = max((int(name) for name in children(spark, claims) if name.isdigit()), default=0)
        taken = max(last, int(read_text(spark, f"{claims}/{turn}"))) if turn else last
        if create_text(spark, f"{claims}/{turn + 1}", str(taken + n)):
            return taken


def number_parcels(records: DataFrame, path: str) -> DataFrame:
    """Number the parcels of valid order ``records`` that the ledger below ``path``
    doesn't hold, and append them to it. Returns the new rows.

    Writers at work at the same time never give the same number; each must
    have its own orders, since neither sees what the other is about to number.
    """
    spark = records.sparkSession
    runs = [f"{path}/ledger/{name}" for name in children(spark, f"{path}/ledger")]
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(*runs) if runs else spark.createDataFrame([], LEDGER_SCHEMA)
    parcels = parcel_orders(records).join(ledger.select("order_id"), "order_id", "left_anti").persist()
    try:
        last = spark.range(1).select(last_tracking_value(ledger)).first()[0]
        first = claim_numbers(spark, f"{path}/claims", parcels.count(), last)
        run = f"{path}/ledger/{uuid.uuid4().hex[:12]}"
        assign_numbers(parcels, F.lit(first).cast("long"), ["first_ts", "order_id"]).select(
            "order_id", "tracking_number").write.parquet(run)
    finally:
        parcels.unpersist()
    return spark.read.schema(LEDGER_SCHEMA).parquet(run)
