-- Reference result of order_archive_job (DuckDB), read with the shared definitions.
SELECT t.msg_partition, t.msg_offset, t.txt AS raw_json, v.order_id, v.zipcode, v.order_ts,
       v.line_count, CASE WHEN v.order_id IS NULL THEN 'rejected' END AS reject_reason
FROM feed_text t LEFT JOIN v_orders v USING (msg_partition, msg_offset)
