-- Reference result of cursor_missed_statuses (DuckDB), read with the shared definitions.
SELECT recv_id, order_id, status, status_date, received_at,
       (epoch_us(received_at) - epoch_us(status_date)) / 1e6 AS delay_seconds
FROM v_events
WHERE status_date <= (SELECT max(synced_at) AT TIME ZONE 'UTC' FROM sync_log WHERE sync_type = 'parcel')
  AND received_at > (SELECT max(synced_at) AT TIME ZONE 'UTC' FROM sync_log WHERE sync_type = 'parcel')
