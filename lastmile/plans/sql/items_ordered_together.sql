-- Reference result of items_ordered_together (DuckDB), read with the shared definitions.
WITH baskets AS (SELECT DISTINCT order_id, item_id FROM v_first_lines),
item_orders AS (SELECT item_id, count(*) AS n FROM baskets GROUP BY item_id)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_orders,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / CAST(any_value(x.n) * any_value(y.n) AS DOUBLE) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.item_id < b.item_id
JOIN item_orders x ON x.item_id = a.item_id JOIN item_orders y ON y.item_id = b.item_id
GROUP BY a.item_id, b.item_id
