-- Reference result of analytics_rows (DuckDB), read with the shared definitions.
SELECT o.msg_partition, o.msg_offset, o.order_id, o.zipcode,
  CASE WHEN o.items IS NULL THEN NULL WHEN len(o.items) = 0 THEN '[]'
       ELSE '[' || array_to_string(list_transform(o.items, lambda x: '{"item_id":' || x.item_id || ',"quantity":' || x.quantity || '}'), ',') || ']' END AS items,
  o.order_ts AS order_timestamp, CAST(NULL AS VARCHAR) AS tracking_number, CAST(NULL AS VARCHAR) AS status, CAST(NULL AS TIMESTAMP) AS status_date
FROM v_orders o
