-- Reference result of status_validate (DuckDB), read with the shared definitions.
SELECT recv_id,
  CASE WHEN ok THEN order_id END AS order_id, CASE WHEN ok THEN tracking_number END AS tracking_number,
  CASE WHEN ok THEN status END AS status, CASE WHEN ok THEN status_date END AS status_date,
  CASE WHEN ok THEN NULL ELSE 'rejected' END AS reject_reason
FROM v_status_checked
