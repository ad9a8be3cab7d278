-- Reference result of stream_status_counts (DuckDB), read with the shared definitions.
SELECT status, count(*) AS n, count(DISTINCT order_id) AS n_orders FROM v_events GROUP BY status
