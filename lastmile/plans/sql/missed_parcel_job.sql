-- Reference result of missed_parcel_job (DuckDB), read with the shared definitions.
SELECT CAST(order_id AS VARCHAR) AS key,
  '{"order_id":' || order_id
  || CASE WHEN zipcode IS NULL THEN '' ELSE ',"zipcode":' || to_json(zipcode) END
  || CASE WHEN total_dimensions IS NULL THEN '' ELSE ',"dimensions":' || total_dimensions END
  || CASE WHEN total_weight IS NULL THEN '' ELSE ',"weight":' || total_weight END
  || ',"creation_date":"' || strftime(order_ts, '%Y-%m-%dT%H:%M:%S.') || lpad(CAST((microsecond(order_ts) % 1000000) // 1000 AS VARCHAR), 3, '0') || 'Z"}' AS value
FROM v_parcels p JOIN (
  SELECT order_id AS o, zipcode AS z, order_ts AS t FROM (
    SELECT *, max(order_ts) OVER (ORDER BY msg_ts, msg_partition, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL 2 MINUTE AS watermark
    FROM v_orders WHERE line_count > 0)
  GROUP BY ALL HAVING bool_and(coalesce(order_ts < watermark, false))
) ON o = p.order_id AND t = p.order_ts AND z IS NOT DISTINCT FROM p.zipcode
