-- Reference result of order_timeline (DuckDB), read with the shared definitions.
WITH happened AS (
  SELECT order_id, order_ts AS event_time, 'order' AS source, zipcode AS detail, 0 AS s, msg_ts AS a, msg_partition AS b, msg_offset AS c FROM v_orders
  UNION ALL
  SELECT CAST(trim(r.order_ref, ' ') AS BIGINT), r.sent_at AT TIME ZONE 'UTC', 'carrier_call', l.tracking_number, 1, NULL, 0, r.reply_id
  FROM carrier_replies r LEFT JOIN v_ledger l USING (reply_id)
  WHERE regexp_full_match(trim(r.order_ref, ' '), '-?[0-9]+') AND try_cast(trim(r.order_ref, ' ') AS BIGINT) IS NOT NULL
  UNION ALL
  SELECT order_id, status_date, 'status', status, 2, received_at, 0, recv_id FROM v_events
)
SELECT order_id, row_number() OVER w AS seq, event_time, source, detail,
       (epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 1000000.0 AS wait_seconds
FROM happened WINDOW w AS (PARTITION BY order_id ORDER BY event_time, s, a, b, c)
