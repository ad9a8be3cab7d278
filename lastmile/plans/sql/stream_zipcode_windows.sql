-- Reference result of stream_zipcode_windows (DuckDB), read with the shared definitions.
WITH r AS (SELECT zipcode, order_ts FROM v_orders WHERE line_count > 0)
SELECT time_bucket(INTERVAL 1 HOUR, order_ts) AS window_start, time_bucket(INTERVAL 1 HOUR, order_ts) + INTERVAL 1 HOUR AS window_end,
       zipcode, count(*) AS n
FROM r GROUP BY 1, 2, 3
HAVING time_bucket(INTERVAL 1 HOUR, order_ts) + INTERVAL 1 HOUR <= (SELECT max(order_ts) FROM r) - INTERVAL 2 MINUTE
