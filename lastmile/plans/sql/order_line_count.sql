-- Reference result of order_line_count (DuckDB), read with the shared definitions.
SELECT msg_partition, msg_offset, order_id, line_count AS n_lines FROM v_orders
