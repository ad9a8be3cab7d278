-- Reference result of analytics_jdbc_export (DuckDB), read with the shared definitions.
WITH cut AS (SELECT max(synced_at) AT TIME ZONE 'UTC' AS c FROM sync_log),
bo AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY msg_ts, msg_partition, msg_offset) AS r2
       FROM v_orders WHERE msg_ts <= (SELECT c FROM cut)) WHERE r2 = 1),
bt AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, reply_id DESC) AS r2
       FROM v_ledger WHERE sent_at <= (SELECT c FROM cut)) WHERE r2 = 1),
bs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY received_at, recv_id) AS r2
       FROM v_events WHERE received_at <= (SELECT c FROM cut)) WHERE r2 = 1),
before AS (SELECT bo.order_id, bt.tracking_number, bs.status, bs.status_date FROM bo
           LEFT JOIN bt USING (order_id) LEFT JOIN bs USING (order_id))
SELECT CASE WHEN b.order_id IS NULL THEN 'insert' ELSE 'update' END AS op,
       r.order_id, r.zipcode, r.items, r.order_timestamp, r.tracking_number, r.status, r.status_date
FROM v_report r LEFT JOIN before b USING (order_id)
WHERE b.order_id IS NULL OR r.tracking_number IS DISTINCT FROM b.tracking_number
   OR r.status IS DISTINCT FROM b.status OR r.status_date IS DISTINCT FROM b.status_date
