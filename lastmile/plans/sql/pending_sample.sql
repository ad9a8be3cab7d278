-- Reference result of pending_sample (DuckDB), read with the shared definitions.
SELECT CAST(row_number() OVER (ORDER BY md5('42:' || tracking_number), tracking_number, reply_id) AS INTEGER) AS rank,
       reply_id, order_id, tracking_number
FROM v_ledger WHERE order_id NOT IN (SELECT order_id FROM v_events)
QUALIFY rank <= 5
