-- Reference result of delivery_wait_curve (DuckDB), read with the shared definitions.
WITH as_of AS (SELECT max(received_at) AT TIME ZONE 'UTC' AS t FROM status_feed),
started AS (SELECT order_id, min(sent_at) AS start FROM v_ledger GROUP BY order_id HAVING min(sent_at) <= (SELECT t FROM as_of)),
waits AS (
  SELECT s.order_id, min(e.received_at) AS delivered_at,
         (epoch_us(coalesce(min(e.received_at), (SELECT t FROM as_of))) - epoch_us(any_value(s.start))) // 86400000000 AS days
  FROM started s LEFT JOIN v_events e ON e.order_id = s.order_id AND e.status = 'delivered' AND e.received_at >= s.start
  GROUP BY s.order_id),
daily AS (
  SELECT days, (SELECT count(*) FROM waits o WHERE o.days >= w.days) AS n_open, count(delivered_at) AS n_delivered FROM waits w GROUP BY days)
SELECT CAST(days AS INTEGER) AS days, n_open, n_delivered,
       1 - (SELECT product(1 - e.n_delivered / e.n_open) FROM daily e WHERE e.days <= d.days) AS share_delivered
FROM daily d WHERE n_delivered > 0
