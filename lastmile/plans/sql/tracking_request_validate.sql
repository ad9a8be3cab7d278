-- Reference result of tracking_request_validate (DuckDB), read with the shared definitions.
SELECT reply_id, order_ref,
  CASE WHEN regexp_full_match(trim(order_ref, ' '), '-?[0-9]+') THEN try_cast(trim(order_ref, ' ') AS BIGINT) END AS order_id,
  CASE WHEN regexp_full_match(trim(order_ref, ' '), '-?[0-9]+') THEN try_cast(trim(order_ref, ' ') AS BIGINT) IS NOT NULL ELSE false END AS valid
FROM carrier_replies
