"""Publishing order documents and parcel messages to a topic or a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lastmile.operators.orders import encode_order_messages


def publish_orders(documents: DataFrame, target: str, topic: str | None = None,
                   kafka_options: dict[str, str] | None = None) -> None:
    """Write order documents (order_id, zipcode, order_ts, items) as
    unkeyed JSON messages: to a Kafka topic when ``topic`` is given, else as
    Parquet added to ``target`` with the order id beside key and value."""
    messages = encode_order_messages(documents)
    if topic:
        (messages.select("key", messages["value"].cast("binary").alias("value"))
         .write.format("kafka").options(**(kafka_options or {})).option("topic", topic).save())
    else:
        messages.write.mode("append").parquet(target)


def publish_parcels(messages: DataFrame, target: str, topic: str | None = None,
                    kafka_options: dict[str, str] | None = None) -> None:
    """Write keyed parcel messages (key, value) to a Kafka topic or a folder."""
    if topic:
        (messages.selectExpr("CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value")
         .write.format("kafka").options(**(kafka_options or {})).option("topic", topic).save())
    else:
        messages.write.mode("append").parquet(target)
