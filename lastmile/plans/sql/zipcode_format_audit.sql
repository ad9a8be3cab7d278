-- Reference result of zipcode_format_audit (DuckDB), read with the shared definitions.
SELECT order_id, zipcode, problem FROM (
  SELECT order_id, zipcode,
    CASE WHEN zipcode IS NULL THEN 'missing'
         WHEN (regexp_full_match(zipcode, '[0-9]{4}[A-Z]{2}') AND substr(zipcode, 5, 1) = substr(zipcode, 6, 1)) THEN NULL
         WHEN (regexp_full_match(trim(zipcode, ' '), '[0-9]{4}[A-Z]{2}') AND substr(trim(zipcode, ' '), 5, 1) = substr(trim(zipcode, ' '), 6, 1)) THEN 'padded'
         WHEN (regexp_full_match(upper(zipcode), '[0-9]{4}[A-Z]{2}') AND substr(upper(zipcode), 5, 1) = substr(upper(zipcode), 6, 1)) THEN 'lower_case'
         ELSE 'invalid' END AS problem
  FROM v_first) WHERE problem IS NOT NULL
