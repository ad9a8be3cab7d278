-- Reference result of unknown_item_lines (DuckDB), read with the shared definitions.
SELECT item_id, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM v_first_lines WHERE item_id NOT IN (SELECT item_id FROM item_master) GROUP BY item_id
