-- Reference result of delivery_lead_time (DuckDB), read with the shared definitions.
SELECT order_id, order_timestamp, status_date, (epoch_us(status_date) - epoch_us(order_timestamp)) / 1e6 AS lead_seconds
FROM v_report WHERE status = 'delivered'
