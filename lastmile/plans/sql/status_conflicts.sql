-- Reference result of status_conflicts (DuckDB), read with the shared definitions.
SELECT order_id, arg_min(status, (received_at, recv_id)) AS first_status, arg_max(status, (received_at, recv_id)) AS last_status,
       count(*) AS n_events
FROM v_events GROUP BY order_id HAVING arg_min(status, (received_at, recv_id)) <> arg_max(status, (received_at, recv_id))
