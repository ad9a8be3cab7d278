-- Reference result of accepted_responses (DuckDB), read with the shared definitions.
SELECT reply_id, sent_at, order_id, tracking_number FROM v_ledger
