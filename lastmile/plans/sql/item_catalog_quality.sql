-- Reference result of item_catalog_quality (DuckDB), read with the shared definitions.
SELECT item_id, concat_ws(',', CASE WHEN height IS NULL THEN 'height' END, CASE WHEN length IS NULL THEN 'length' END,
       CASE WHEN width IS NULL THEN 'width' END, CASE WHEN weight IS NULL THEN 'weight' END,
       CASE WHEN price IS NULL THEN 'price' END) AS missing
FROM item_master WHERE height IS NULL OR length IS NULL OR width IS NULL OR weight IS NULL OR price IS NULL
