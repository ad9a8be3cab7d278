-- Reference result of item_master_refresh_job (DuckDB), read with the shared definitions.
SELECT item_id, height, length, width, dimensions, weight, price FROM v_items
