-- Reference result of analytics_refresh_replay (DuckDB), read with the shared definitions.
WITH b AS (
  SELECT DISTINCT synced_at AT TIME ZONE 'UTC' AS boundary FROM sync_log
), rounds AS (
  SELECT CAST(row_number() OVER (ORDER BY boundary) AS INTEGER) AS round, boundary FROM b
  UNION ALL SELECT CAST((SELECT count(*) FROM b) + 1 AS INTEGER), NULL
), firsts AS (
  SELECT order_id, min(msg_ts) AS t FROM v_orders GROUP BY order_id
), tracked AS (
  SELECT order_id, min(sent_at) AS t FROM v_ledger GROUP BY order_id
), statused AS (
  SELECT order_id, min(received_at) AS t FROM v_events GROUP BY order_id
)
SELECT r.round, r.boundary,
  (SELECT count(*) FROM firsts f WHERE r.boundary IS NULL OR f.t <= r.boundary) AS n_orders,
  (SELECT count(*) FROM firsts f JOIN tracked k USING (order_id)
     WHERE r.boundary IS NULL OR (f.t <= r.boundary AND k.t <= r.boundary)) AS n_tracked,
  (SELECT count(*) FROM firsts f JOIN statused s USING (order_id)
     WHERE r.boundary IS NULL OR (f.t <= r.boundary AND s.t <= r.boundary)) AS n_with_status
FROM rounds r
