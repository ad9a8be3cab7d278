-- Reference result of stuck_parcels (DuckDB), read with the shared definitions.
WITH a AS (SELECT max(received_at) AS as_of FROM status_json)
SELECT t.order_id, t.tracking_number, t.sent_at, (epoch_us((SELECT as_of FROM a)) - epoch_us(t.sent_at)) / 86400e6 AS days_waiting
FROM v_last_tracking t
WHERE t.sent_at <= (SELECT as_of FROM a) - INTERVAL 7 DAY AND t.order_id NOT IN (SELECT order_id FROM v_events)
