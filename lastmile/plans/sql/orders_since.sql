-- Reference result of orders_since (DuckDB), read with the shared definitions.
SELECT msg_partition, msg_offset, order_id, order_ts FROM v_orders
WHERE (SELECT max(synced_at) FROM sync_log WHERE sync_type = 'orders') IS NULL
   OR order_ts > (SELECT max(synced_at) AT TIME ZONE 'UTC' FROM sync_log WHERE sync_type = 'orders')
