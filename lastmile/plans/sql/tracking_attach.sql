-- Reference result of tracking_attach (DuckDB), read with the shared definitions.
SELECT o.msg_partition, o.msg_offset, o.order_id, t.tracking_number
FROM v_orders o LEFT JOIN v_last_tracking t USING (order_id)
