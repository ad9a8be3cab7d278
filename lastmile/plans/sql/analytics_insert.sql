-- Reference result of analytics_insert (DuckDB), read with the shared definitions.
SELECT r.order_id, r.zipcode, r.items, r.order_timestamp FROM v_report r JOIN v_first f USING (order_id)
WHERE (SELECT max(synced_at) FROM sync_log) IS NULL OR f.msg_ts > (SELECT max(synced_at) AT TIME ZONE 'UTC' FROM sync_log)
