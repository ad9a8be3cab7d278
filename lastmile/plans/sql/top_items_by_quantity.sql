-- Reference result of top_items_by_quantity (DuckDB), read with the shared definitions.
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, item_id) AS INTEGER) AS rank, item_id, quantity FROM (
  SELECT item_id, CAST(sum(quantity) AS BIGINT) AS quantity FROM v_first_lines GROUP BY item_id)
QUALIFY rank <= 10
