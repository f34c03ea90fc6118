-- Filings delivered in more than one period, with first and last delivery period.
WITH d AS (
  SELECT adsh, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(substr(source_file, 1, 4) AS INTEGER) END * 4 + CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(right(source_file, 1) AS INTEGER) END - 1 AS p FROM fs_sub),
g AS (
  SELECT adsh, MIN(p) AS f, MAX(p) AS l, COUNT(DISTINCT p) AS n_periods, COUNT(*) AS n_rows
  FROM d WHERE p IS NOT NULL GROUP BY adsh)
SELECT adsh, CAST(f // 4 AS INTEGER) AS first_year, CAST(f % 4 + 1 AS INTEGER) AS first_quarter,
       CAST(l // 4 AS INTEGER) AS last_year, CAST(l % 4 + 1 AS INTEGER) AS last_quarter, n_periods, n_rows
FROM g WHERE n_periods > 1
