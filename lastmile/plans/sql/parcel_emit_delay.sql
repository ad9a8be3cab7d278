-- Reference result of parcel_emit_delay (DuckDB), read with the shared definitions.
WITH seen AS (
  SELECT msg_ts, msg_partition, msg_offset, order_ts,
         max(order_ts) OVER (ORDER BY msg_ts, msg_partition, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
         max(order_ts) OVER (ORDER BY msg_ts, msg_partition, msg_offset) AS upto
  FROM v_orders WHERE line_count > 0
), waits AS (
  SELECT s.msg_ts, coalesce(s.order_ts < s.before - INTERVAL 2 MINUTES, false) AS late,
         CASE WHEN s.upto >= s.order_ts + INTERVAL 2 MINUTES THEN s.msg_ts
              ELSE (SELECT min(r.msg_ts) FROM seen r WHERE r.upto >= s.order_ts + INTERVAL 2 MINUTES) END AS emitted
  FROM seen s
), delays AS (
  SELECT msg_ts::DATE AS day, late, CASE WHEN NOT late THEN (epoch_us(emitted) - epoch_us(msg_ts)) / 1000000.0 END AS d FROM waits
)
SELECT day, count(*) AS n, count(*) FILTER (late) AS n_late, count(*) FILTER (NOT late AND d IS NULL) AS n_open,
       quantile_disc(d, 0.5) AS p50_seconds, quantile_disc(d, 0.95) AS p95_seconds, max(d) AS max_seconds
FROM delays GROUP BY day
