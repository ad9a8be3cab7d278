-- Reference result of pending_parcels (DuckDB), read with the shared definitions.
SELECT reply_id, order_id, tracking_number FROM v_ledger WHERE order_id NOT IN (SELECT order_id FROM v_events)
