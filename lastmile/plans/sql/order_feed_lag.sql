-- Reference result of order_feed_lag (DuckDB), read with the shared definitions.
SELECT CAST(msg_ts AS DATE) AS day, count(*) AS n,
       count(*) FILTER (WHERE epoch_us(msg_ts) - epoch_us(order_ts) > 120000000) AS n_late,
       max((epoch_us(msg_ts) - epoch_us(order_ts)) / 1e6) AS max_lag_seconds
FROM v_orders GROUP BY 1
