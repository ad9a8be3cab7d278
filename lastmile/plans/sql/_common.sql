-- Shared definitions of the reference queries (DuckDB). Tables are views
-- named after the logs; every timestamp is turned into naive UTC.
feed_text AS (
  SELECT msg_partition, msg_offset, msg_ts AT TIME ZONE 'UTC' AS msg_ts, msg_value,
         CASE WHEN msg_value IS NOT NULL THEN try(decode(msg_value)) END AS txt
  FROM order_feed
),
feed_json AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN
                 CASE WHEN json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END END AS j
  FROM feed_text
),
feed_fields AS (
  SELECT *,
    json_type(j, '$.order_id') AS oid_t,
    json_type(j, '$.timestamp') AS ts_t,
    json_extract_string(j, '$.timestamp') AS ts_s,
    json_type(j, '$.item_id') AS it_t
  FROM feed_json WHERE j IS NOT NULL
),
feed_typed AS (
  SELECT msg_partition, msg_offset, msg_ts, msg_value,
    CASE WHEN oid_t IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(j, '$.order_id') AS BIGINT) END AS order_id,
    json_extract_string(j, '$.zipcode') AS zipcode,
    CASE WHEN ts_t = 'VARCHAR'
          AND regexp_full_match(ts_s, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?')
         THEN try_cast(regexp_replace(ts_s, 'Z$', '') AS TIMESTAMP) END AS order_ts,
    it_t,
    CASE WHEN it_t = 'ARRAY' THEN json_extract(j, '$.item_id[*]') END AS elems
  FROM feed_fields
),
v_orders AS (
  SELECT msg_partition, msg_offset, msg_ts, msg_value, order_id, zipcode,
    CASE WHEN it_t = 'ARRAY' THEN list_transform(elems, lambda e: {'item_id': json_extract_string(e, '$.item_id')::INTEGER,
                                                              'quantity': json_extract_string(e, '$.quantity')::INTEGER}) END AS items,
    order_ts,
    CAST(CASE WHEN it_t = 'ARRAY' THEN len(elems) ELSE 0 END AS INTEGER) AS line_count
  FROM feed_typed
  WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
    AND (it_t IS NULL OR it_t = 'NULL' OR (it_t = 'ARRAY' AND coalesce(list_bool_and(list_transform(elems, lambda e:
           json_type(e) = 'OBJECT'
           AND coalesce(json_type(e, '$.item_id') IN ('BIGINT', 'UBIGINT'), false)
           AND coalesce(json_type(e, '$.quantity') IN ('BIGINT', 'UBIGINT'), false)
           AND try_cast(json_extract_string(e, '$.item_id') AS INTEGER) IS NOT NULL
           AND try_cast(json_extract_string(e, '$.quantity') AS INTEGER) IS NOT NULL)), true)))
),
v_lines AS (
  SELECT o.msg_partition, o.msg_offset, CAST(u.pos AS INTEGER) AS line_no, o.order_id, o.zipcode, o.order_ts,
         u.line.item_id AS item_id, u.line.quantity AS quantity
  FROM v_orders o,
       LATERAL (SELECT unnest(o.items) AS line, generate_subscripts(o.items, 1) AS pos) u
),
v_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY msg_ts, msg_partition, msg_offset) AS rn_
    FROM v_orders) WHERE rn_ = 1
),
v_first_lines AS (
  SELECT l.* FROM v_lines l JOIN v_first f USING (msg_partition, msg_offset)
),
v_items AS (
  SELECT item_id, height, length, width,
         CAST(height AS BIGINT) * length * width AS dimensions, weight, price
  FROM item_master
),
v_measured AS (
  SELECT l.*, i.dimensions, i.weight, i.price,
         i.dimensions * l.quantity AS line_dimensions,
         CAST(i.weight AS BIGINT) * l.quantity AS line_weight,
         CAST(i.price AS BIGINT) * l.quantity AS line_cost
  FROM v_lines l LEFT JOIN v_items i USING (item_id)
),
v_parcels AS (
  SELECT order_id, zipcode, order_ts,
         CAST(sum(line_dimensions) AS BIGINT) AS total_dimensions,
         CAST(sum(line_weight) AS BIGINT) AS total_weight,
         CAST(sum(line_cost) AS BIGINT) AS total_cost
  FROM v_measured GROUP BY order_id, zipcode, order_ts
),
v_first_parcels AS (
  SELECT l.order_id, l.zipcode, l.order_ts,
         CAST(sum(i.dimensions * l.quantity) AS BIGINT) AS total_dimensions,
         CAST(sum(CAST(i.weight AS BIGINT) * l.quantity) AS BIGINT) AS total_weight,
         CAST(sum(CAST(i.price AS BIGINT) * l.quantity) AS BIGINT) AS total_cost
  FROM v_first_lines l LEFT JOIN v_items i USING (item_id)
  GROUP BY l.order_id, l.zipcode, l.order_ts
),
replies_json AS (
  SELECT reply_id, sent_at AT TIME ZONE 'UTC' AS sent_at, order_ref, status_code, error, elapsed_ms,
         CASE WHEN status_code = 200 AND body IS NOT NULL AND json_valid(body) THEN
              CASE WHEN json_type(body::JSON) = 'OBJECT' THEN body::JSON END END AS j
  FROM carrier_replies
),
v_ledger AS (
  SELECT reply_id, sent_at, try_cast(json_extract_string(j, '$.order_id') AS BIGINT) AS order_id,
         json_extract_string(j, '$.tracking_number') AS tracking_number
  FROM replies_json
  WHERE j IS NOT NULL AND coalesce(json_type(j, '$.order_id') IN ('BIGINT', 'UBIGINT'), false)
    AND try_cast(json_extract_string(j, '$.order_id') AS BIGINT) IS NOT NULL
    AND coalesce(json_type(j, '$.tracking_number') = 'VARCHAR', false)
),
status_json AS (
  SELECT recv_id, received_at AT TIME ZONE 'UTC' AS received_at, endpoint,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN
              CASE WHEN json_type(body::JSON) = 'OBJECT' THEN body::JSON END END AS j
  FROM status_feed
),
status_typed AS (
  SELECT recv_id, received_at, endpoint, j,
    CASE WHEN json_type(j, '$.order_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(j, '$.order_id') AS BIGINT)
         WHEN json_type(j, '$.order_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.order_id'), '[0-9]+')
         THEN try_cast(json_extract_string(j, '$.order_id') AS BIGINT) END AS order_id,
    CASE WHEN json_type(j, '$.tracking_number') = 'VARCHAR' THEN json_extract_string(j, '$.tracking_number') END AS tracking_number,
    CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN json_extract_string(j, '$.status') END AS status,
    CASE WHEN json_type(j, '$.status_time') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(j, '$.status_time'),
                                '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?')
         THEN try_cast(regexp_replace(json_extract_string(j, '$.status_time'), 'Z$', '') AS TIMESTAMP) END AS status_date
  FROM status_json
),
v_status_checked AS (
  SELECT recv_id, received_at, order_id, tracking_number, status, status_date,
         coalesce(endpoint = '/send-status' AND j IS NOT NULL AND order_id IS NOT NULL
                  AND tracking_number IS NOT NULL AND length(tracking_number) <= 50
                  AND status IS NOT NULL AND length(status) <= 20 AND status_date IS NOT NULL, false) AS ok
  FROM status_typed
),
v_events AS (
  SELECT recv_id, received_at, order_id, tracking_number, status, status_date FROM v_status_checked WHERE ok
),
v_first_status AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY received_at, recv_id) AS rn_ FROM v_events)
  WHERE rn_ = 1
),
v_last_status AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, recv_id DESC) AS rn_ FROM v_events)
  WHERE rn_ = 1
),
v_last_tracking AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, reply_id DESC) AS rn_ FROM v_ledger)
  WHERE rn_ = 1
),
v_report AS (
  SELECT f.order_id, f.zipcode,
         CASE WHEN f.items IS NULL THEN NULL
              WHEN len(f.items) = 0 THEN '[]'
              ELSE '[' || array_to_string(list_transform(f.items, lambda x: '{"item_id":' || x.item_id || ',"quantity":' || x.quantity || '}'), ',') || ']' END AS items,
         f.order_ts AS order_timestamp, t.tracking_number, s.status, s.status_date, f.line_count
  FROM v_first f
  LEFT JOIN v_last_tracking t USING (order_id)
  LEFT JOIN v_first_status s USING (order_id)
)
