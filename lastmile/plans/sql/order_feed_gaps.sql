-- Reference result of order_feed_gaps (DuckDB), read with the shared definitions.
SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       arg_min(msg_ts, msg_offset) AS first_ts, arg_max(msg_ts, msg_offset) AS last_ts,
       min(msg_offset) - coalesce(lag(max(msg_offset)) OVER (PARTITION BY msg_partition ORDER BY min(msg_offset)), -1) - 1 AS n_lost
FROM (SELECT msg_partition, msg_offset, msg_ts, msg_offset - row_number() OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS run
      FROM (SELECT DISTINCT msg_partition, msg_offset, msg_ts FROM feed_text))
GROUP BY msg_partition, run
