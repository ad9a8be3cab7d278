-- Reference result of parcel_totals (DuckDB), read with the shared definitions.
SELECT * FROM v_parcels
