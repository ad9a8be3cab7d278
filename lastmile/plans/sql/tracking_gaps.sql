-- Reference result of tracking_gaps (DuckDB), read with the shared definitions.
WITH nums AS (
  SELECT DISTINCT CAST(substr(tracking_number, 5) AS BIGINT) AS n FROM v_ledger
  WHERE regexp_full_match(tracking_number, 'JVLG[0-9]{10}')
), seq AS (
  SELECT n, lead(n) OVER (ORDER BY n) AS nx FROM nums
)
SELECT 'JVLG' || lpad(CAST(n + 1 AS VARCHAR), 10, '0') AS gap_start,
       'JVLG' || lpad(CAST(nx - 1 AS VARCHAR), 10, '0') AS gap_end,
       nx - n - 1 AS n_missing
FROM seq WHERE nx - n > 1
