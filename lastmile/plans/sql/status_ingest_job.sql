-- Reference result of status_ingest_job (DuckDB), read with the shared definitions.
SELECT recv_id, received_at, order_id, tracking_number, status, status_date FROM v_events
