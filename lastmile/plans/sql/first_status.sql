-- Reference result of first_status (DuckDB), read with the shared definitions.
SELECT order_id, recv_id, tracking_number, status, status_date FROM v_first_status
