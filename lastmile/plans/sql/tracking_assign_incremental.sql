-- Reference result of tracking_assign_incremental (DuckDB), read with the shared definitions.
WITH b AS (
  SELECT DISTINCT synced_at AT TIME ZONE 'UTC' AS boundary FROM sync_log
), numbered_bounds AS (
  SELECT boundary, CAST(row_number() OVER (ORDER BY boundary) AS INTEGER) AS round FROM b
), recs AS (
  SELECT o.order_id, o.order_ts,
         coalesce((SELECT min(nb.round) FROM numbered_bounds nb WHERE o.msg_ts <= nb.boundary),
                  (SELECT count(*) FROM b) + 1) AS round
  FROM v_orders o WHERE o.line_count > 0
), first_round AS (
  SELECT order_id, min(round) AS round FROM recs GROUP BY order_id
), keyed AS (
  SELECT f.order_id, f.round, min(r.order_ts) AS ts
  FROM first_round f JOIN recs r ON r.order_id = f.order_id AND r.round = f.round
  GROUP BY f.order_id, f.round
)
SELECT order_id, 'JVLG' || lpad(CAST(1 + row_number() OVER (ORDER BY round, ts, order_id) AS VARCHAR), 10, '0') AS tracking_number,
       CAST(round AS INTEGER) AS round
FROM keyed
