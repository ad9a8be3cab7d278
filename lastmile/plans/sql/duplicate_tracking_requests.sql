-- Reference result of duplicate_tracking_requests (DuckDB), read with the shared definitions.
SELECT order_id, count(*) AS n_numbers, arg_min(tracking_number, (sent_at, reply_id)) AS first_tracking,
       arg_max(tracking_number, (sent_at, reply_id)) AS last_tracking
FROM v_ledger GROUP BY order_id HAVING count(*) >= 2
