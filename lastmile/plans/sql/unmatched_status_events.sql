-- Reference result of unmatched_status_events (DuckDB), read with the shared definitions.
SELECT recv_id, order_id, tracking_number, reason FROM (
  SELECT e.recv_id, e.order_id, e.tracking_number,
    CASE WHEN e.order_id NOT IN (SELECT order_id FROM v_orders) THEN 'unknown_order'
         WHEN NOT EXISTS (SELECT 1 FROM v_ledger l WHERE l.order_id = e.order_id AND l.tracking_number = e.tracking_number)
         THEN 'tracking_mismatch' END AS reason
  FROM v_events e) WHERE reason IS NOT NULL
