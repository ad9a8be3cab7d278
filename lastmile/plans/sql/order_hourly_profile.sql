-- Reference result of order_hourly_profile (DuckDB), read with the shared definitions.
SELECT CAST(hour(order_ts) AS INTEGER) AS hour, count(*) AS n_orders,
       CAST(sum(line_count) AS BIGINT) AS n_lines, count(DISTINCT zipcode) AS n_zipcodes
FROM v_first GROUP BY 1
