-- Reference result of line_measures (DuckDB), read with the shared definitions.
SELECT msg_partition, msg_offset, line_no, order_id, item_id, quantity, line_dimensions, line_weight, line_cost FROM v_measured
