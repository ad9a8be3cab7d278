-- Reference result of sync_counts (DuckDB), read with the shared definitions.
WITH c AS (SELECT max(synced_at) FILTER (WHERE sync_type = 'orders') AT TIME ZONE 'UTC' AS co,
                  max(synced_at) FILTER (WHERE sync_type = 'parcel') AT TIME ZONE 'UTC' AS cp FROM sync_log)
SELECT 'orders' AS sync_type, count(*) AS n FROM v_orders WHERE (SELECT co FROM c) IS NULL OR order_ts > (SELECT co FROM c)
UNION ALL
SELECT 'parcel', count(*) FROM v_events WHERE (SELECT cp FROM c) IS NULL OR status_date > (SELECT cp FROM c)
