-- Reference result of zipcode_daily_parcels (DuckDB), read with the shared definitions.
SELECT CAST(order_ts AS DATE) AS day, zipcode, count(*) AS n_parcels,
       CAST(sum(total_dimensions) AS BIGINT) AS total_dimensions, CAST(sum(total_weight) AS BIGINT) AS total_weight,
       CAST(sum(total_cost) AS BIGINT) AS total_cost
FROM v_first_parcels GROUP BY 1, 2
