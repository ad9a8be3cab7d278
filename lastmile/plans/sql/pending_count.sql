-- Reference result of pending_count (DuckDB), read with the shared definitions.
SELECT count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM v_events)) AS n, count(*) AS total FROM v_ledger
