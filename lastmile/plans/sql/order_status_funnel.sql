-- Reference result of order_status_funnel (DuckDB), read with the shared definitions.
SELECT CAST(order_timestamp AS DATE) AS day, count(*) AS n_orders, count(*) FILTER (WHERE line_count > 0) AS n_parcels,
       count(tracking_number) AS n_tracked, count(status) AS n_with_status, count(*) FILTER (WHERE status = 'delivered') AS n_delivered
FROM v_report GROUP BY 1
