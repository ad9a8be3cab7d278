-- Reference result of duplicate_orders (DuckDB), read with the shared definitions.
SELECT o.msg_partition, o.msg_offset, o.order_id, f.msg_partition AS first_partition,
       f.msg_offset AS first_offset, o.msg_value = f.msg_value AS same_content
FROM v_orders o JOIN v_first f USING (order_id)
WHERE NOT (o.msg_partition = f.msg_partition AND o.msg_offset = f.msg_offset)
