-- Reference result of parcel_encode (DuckDB), read with the shared definitions.
SELECT CAST(order_id AS VARCHAR) AS key,
  '{"order_id":' || order_id
  || CASE WHEN zipcode IS NULL THEN '' ELSE ',"zipcode":' || to_json(zipcode) END
  || CASE WHEN total_dimensions IS NULL THEN '' ELSE ',"dimensions":' || total_dimensions END
  || CASE WHEN total_weight IS NULL THEN '' ELSE ',"weight":' || total_weight END
  || ',"creation_date":"' || strftime(order_ts, '%Y-%m-%dT%H:%M:%S.') || lpad(CAST((microsecond(order_ts) % 1000000) // 1000 AS VARCHAR), 3, '0') || 'Z"}' AS value
FROM v_parcels
