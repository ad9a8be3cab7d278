-- Reference result of parcel_batch_job (DuckDB), read with the shared definitions.
SELECT * FROM v_parcels
