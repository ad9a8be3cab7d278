-- Reference result of top_zipcodes_by_volume (DuckDB), read with the shared definitions.
SELECT CAST(row_number() OVER (ORDER BY volume DESC, zipcode) AS INTEGER) AS rank, zipcode, volume, n_parcels FROM (
  SELECT zipcode, CAST(coalesce(sum(total_dimensions), 0) AS BIGINT) AS volume, count(*) AS n_parcels
  FROM v_first_parcels WHERE zipcode IS NOT NULL GROUP BY zipcode)
QUALIFY rank <= 10
