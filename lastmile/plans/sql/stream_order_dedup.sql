-- Reference result of stream_order_dedup (DuckDB), read with the shared definitions.
SELECT msg_partition, msg_offset, order_id, zipcode, items, order_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY msg_value ORDER BY msg_ts, msg_partition, msg_offset) AS rn_ FROM v_orders)
WHERE rn_ = 1
