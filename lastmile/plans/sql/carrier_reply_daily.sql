-- Reference result of carrier_reply_daily (DuckDB), read with the shared definitions.
SELECT CAST(sent_at AS DATE) AS day, status_code, count(*) AS n, count(DISTINCT order_ref) AS n_orders,
       count(elapsed_ms) AS n_with_elapsed
FROM replies_json GROUP BY 1, 2
