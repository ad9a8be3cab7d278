-- Reference result of ledger_status_update (DuckDB), read with the shared definitions.
SELECT l.reply_id, l.order_id, l.tracking_number, s.status, s.status IS NOT NULL AS changed
FROM v_ledger l LEFT JOIN v_last_status s USING (order_id)
