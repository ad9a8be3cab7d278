-- Reference result of status_daily_counts (DuckDB), read with the shared definitions.
SELECT CAST(status_date AS DATE) AS day, status, count(*) AS n_events, count(DISTINCT order_id) AS n_orders
FROM v_events GROUP BY 1, 2
