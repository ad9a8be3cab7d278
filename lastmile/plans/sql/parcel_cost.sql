-- Reference result of parcel_cost (DuckDB), read with the shared definitions.
SELECT order_id, zipcode, order_ts, total_cost FROM v_parcels
