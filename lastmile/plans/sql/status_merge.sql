-- Reference result of status_merge (DuckDB), read with the shared definitions.
SELECT o.order_id, s.status, s.status_date FROM (SELECT DISTINCT order_id FROM v_orders) o
LEFT JOIN v_first_status s USING (order_id)
