-- Reference result of untracked_parcels (DuckDB), read with the shared definitions.
WITH o AS (SELECT DISTINCT order_id FROM v_orders WHERE line_count > 0 AND order_id NOT IN (SELECT order_id FROM v_ledger)),
r AS (SELECT trim(order_ref, ' ') AS ref, count(*) AS n_requests,
             arg_max_null(status_code, (sent_at, reply_id)) AS last_status_code, arg_max_null(error, (sent_at, reply_id)) AS last_error,
             arg_max(reply_id, (sent_at, reply_id)) AS last_reply
      FROM replies_json GROUP BY 1)
SELECT o.order_id, coalesce(r.n_requests, 0) AS n_requests, r.last_status_code, r.last_error
FROM o LEFT JOIN r ON CAST(o.order_id AS VARCHAR) = r.ref
