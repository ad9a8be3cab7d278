-- Reference result of line_enrich (DuckDB), read with the shared definitions.
SELECT msg_partition, msg_offset, line_no, order_id, zipcode, order_ts, item_id, quantity, dimensions, weight, price FROM v_measured
