-- Reference result of order_repair_job (DuckDB), read with the shared definitions.
WITH shaped AS (
  SELECT msg_partition, msg_offset, json_extract_string(j, '$.order_id') AS oid, json_extract_string(j, '$.timestamp') AS ts,
         json_extract_string(j, '$.zipcode') AS zipcode, json_extract(j, '$.items[*]') AS elems
  FROM feed_json
  WHERE json_type(j, '$.order_id') = 'VARCHAR' AND json_type(j, '$.timestamp') = 'VARCHAR' AND json_type(j, '$.items') = 'ARRAY'
    AND coalesce(json_type(j, '$.zipcode') IN ('VARCHAR', 'NULL'), true)
)
SELECT msg_partition, msg_offset, CAST(oid AS BIGINT) AS order_id,
       '{"order_id":' || CAST(oid AS BIGINT) || ',"zipcode":' || coalesce(CAST(to_json(zipcode) AS VARCHAR), 'null') || ',"item_id":['
       || array_to_string(list_transform(elems, lambda e: '{"item_id":' || json_extract_string(e, '$.item_id')
          || ',"quantity":' || json_extract_string(e, '$.quantity') || '}'), ',') || '],"timestamp":"' || ts || '"}' AS value
FROM shaped
WHERE regexp_full_match(oid, '[0-9]+') AND try_cast(oid AS BIGINT) IS NOT NULL
  AND regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?')
  AND try_cast(regexp_replace(ts, 'Z$', '') AS TIMESTAMP) IS NOT NULL
  AND coalesce(list_bool_and(list_transform(elems, lambda e: json_type(e) = 'OBJECT'
        AND coalesce(json_type(e, '$.item_id') IN ('BIGINT', 'UBIGINT'), false) AND coalesce(json_type(e, '$.quantity') IN ('BIGINT', 'UBIGINT'), false)
        AND try_cast(json_extract_string(e, '$.item_id') AS INTEGER) IS NOT NULL
        AND try_cast(json_extract_string(e, '$.quantity') AS INTEGER) IS NOT NULL)), true)
