-- Reference result of zipcode_area_rollup (DuckDB), read with the shared definitions.
WITH p AS (
  SELECT CASE WHEN length(zipcode) >= 2 THEN substr(zipcode, 1, 2) END AS area, CAST(order_ts AS DATE) AS day, total_cost
  FROM v_first_parcels)
SELECT 'area_day' AS level, area, day, count(*) AS n_parcels, CAST(sum(total_cost) AS BIGINT) AS total_cost FROM p GROUP BY area, day
UNION ALL
SELECT 'area', area, NULL, count(*), CAST(sum(total_cost) AS BIGINT) FROM p GROUP BY area
UNION ALL
SELECT 'all', NULL, NULL, count(*), CAST(sum(total_cost) AS BIGINT) FROM p
