-- Reference result of item_daily_demand (DuckDB), read with the shared definitions.
SELECT CAST(order_ts AS DATE) AS day, item_id, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders,
       CAST(sum(quantity) AS BIGINT) AS quantity, item_id IN (SELECT item_id FROM item_master) AS known
FROM v_first_lines GROUP BY 1, 2
