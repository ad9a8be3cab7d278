-- Reference result of pending_backlog_daily (DuckDB), read with the shared definitions.
WITH days AS (
  SELECT CAST(unnest(generate_series(a, greatest(b, coalesce(c, b)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT min(sent_at::DATE) AS a, max(sent_at::DATE) AS b FROM v_ledger), (SELECT max(received_at::DATE) AS c FROM v_events)
), closing AS (
  SELECT l.sent_at::DATE AS sent, (SELECT min(e.received_at::DATE) FROM v_events e WHERE e.order_id = l.order_id) AS closed FROM v_ledger l
), counted AS (
  SELECT day, (SELECT count(*) FROM closing WHERE sent = day) AS n_new,
         (SELECT count(*) FROM closing WHERE sent <= day AND (closed IS NULL OR closed > day)) AS n_pending
  FROM days
)
SELECT day, n_new, coalesce(lag(n_pending) OVER (ORDER BY day), 0) + n_new - n_pending AS n_closed, n_pending FROM counted
