-- Reference result of order_payload_profile (DuckDB), read with the shared definitions.
SELECT e.key AS field,
       CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                   WHEN 'DOUBLE' THEN 'number' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                   WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' END AS json_type,
       count(*) AS n
FROM feed_json f, json_each(f.j) e
WHERE f.j IS NOT NULL
GROUP BY 1, 2
