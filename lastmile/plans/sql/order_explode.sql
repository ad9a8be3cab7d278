-- Reference result of order_explode (DuckDB), read with the shared definitions.
SELECT msg_partition, msg_offset, line_no, order_id, zipcode, order_ts, item_id, quantity FROM v_lines
