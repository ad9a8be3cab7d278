-- Reference result of tracking_match_audit (DuckDB), read with the shared definitions.
SELECT reply_id, order_id, tracking_number, order_id IN (SELECT order_id FROM v_orders) AS matched FROM v_ledger
