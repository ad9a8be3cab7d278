-- Reference result of tracking_next_number (DuckDB), read with the shared definitions.
SELECT max(tracking_number) AS last_tracking_number,
  coalesce(CAST(substr(max(tracking_number), 5) AS BIGINT) + 1, 1) AS next_number
FROM v_ledger WHERE regexp_full_match(tracking_number, 'JVLG[0-9]{10}')
