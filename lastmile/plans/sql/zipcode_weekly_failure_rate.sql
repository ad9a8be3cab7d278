-- Reference result of zipcode_weekly_failure_rate (DuckDB), read with the shared definitions.
SELECT CASE WHEN length(zipcode) >= 2 THEN substr(zipcode, 1, 2) END AS area,
       CAST(date_trunc('week', order_timestamp) AS DATE) AS week_start,
       count(*) AS n_orders, count(*) FILTER (WHERE status <> 'delivered') AS n_failed,
       count(*) FILTER (WHERE status <> 'delivered') / count(*) AS failure_rate
FROM v_report WHERE status IS NOT NULL GROUP BY 1, 2
