-- Reference result of stream_late_orders (DuckDB), read with the shared definitions.
SELECT msg_partition, msg_offset, order_id, order_ts, watermark FROM (
  SELECT *, max(order_ts) OVER (ORDER BY msg_ts, msg_partition, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 2 MINUTE AS watermark
  FROM v_orders WHERE line_count > 0)
WHERE order_ts < watermark
