-- Reference result of analytics_refresh_job (DuckDB), read with the shared definitions.
SELECT order_id, zipcode, items, order_timestamp, tracking_number, status, status_date FROM v_report
