-- Reference result of order_decode (DuckDB), read with the shared definitions.
SELECT msg_partition, msg_offset, order_id, zipcode, items, order_ts FROM v_orders
