-- Reference result of payload_type_profile (DuckDB), read with the shared definitions.
SELECT e.key AS field,
       CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                   WHEN 'DOUBLE' THEN 'number' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                   WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' END AS json_type,
       count(*) AS n
FROM (SELECT CASE WHEN body IS NOT NULL AND json_valid(body) THEN
                  CASE WHEN json_type(body::JSON) = 'OBJECT' THEN body::JSON END END AS j FROM status_feed) b,
     json_each(b.j) e
WHERE b.j IS NOT NULL
GROUP BY 1, 2
