-- Reference result of tracking_assign (DuckDB), read with the shared definitions.
SELECT order_id, 'JVLG' || lpad(CAST(1 + row_number() OVER (ORDER BY first_ts, order_id) AS VARCHAR), 10, '0') AS tracking_number
FROM (SELECT order_id, min(order_ts) AS first_ts FROM v_orders WHERE line_count > 0 GROUP BY order_id)
