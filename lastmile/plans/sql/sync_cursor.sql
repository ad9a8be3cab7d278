-- Reference result of sync_cursor (DuckDB), read with the shared definitions.
WITH c AS (SELECT max(synced_at) FILTER (WHERE sync_type = 'orders') AT TIME ZONE 'UTC' AS co,
                  max(synced_at) FILTER (WHERE sync_type = 'parcel') AT TIME ZONE 'UTC' AS cp FROM sync_log),
o AS (SELECT count(*) AS n, max(order_ts) AS m FROM v_orders WHERE (SELECT co FROM c) IS NULL OR order_ts > (SELECT co FROM c)),
p AS (SELECT count(*) AS n, max(status_date) AS m FROM v_events WHERE (SELECT cp FROM c) IS NULL OR status_date > (SELECT cp FROM c))
SELECT 'orders' AS sync_type, (SELECT co FROM c) AS old_cursor, CASE WHEN n > 0 THEN m ELSE (SELECT co FROM c) END AS new_cursor, n AS n_read FROM o
UNION ALL
SELECT 'parcel', (SELECT cp FROM c), CASE WHEN n > 0 THEN m ELSE (SELECT cp FROM c) END, n FROM p
