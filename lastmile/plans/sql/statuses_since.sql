-- Reference result of statuses_since (DuckDB), read with the shared definitions.
SELECT recv_id, order_id, status, status_date FROM v_events
WHERE (SELECT max(synced_at) FROM sync_log WHERE sync_type = 'parcel') IS NULL
   OR status_date > (SELECT max(synced_at) AT TIME ZONE 'UTC' FROM sync_log WHERE sync_type = 'parcel')
