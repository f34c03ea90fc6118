-- Deliveries in a later quarter than the filing date's quarter, with the lag in quarters.
WITH d AS (
  SELECT adsh, cik, name, form, filed, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(substr(source_file, 1, 4) AS INTEGER) END AS year, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(right(source_file, 1) AS INTEGER) END AS quarter,
         CAST(filed // 10000 AS INTEGER) AS filed_year, (filed // 100) % 100 AS m
  FROM fs_sub),
e AS (
  SELECT *, CAST((m - 1) // 3 + 1 AS INTEGER) AS filed_quarter FROM d
  WHERE year IS NOT NULL AND filed BETWEEN 10000101 AND 99991231 AND m BETWEEN 1 AND 12)
SELECT adsh, cik, name, form, filed, year, quarter, filed_year, filed_quarter,
       CAST((year * 4 + quarter) - (filed_year * 4 + filed_quarter) AS INTEGER) AS lag_quarters
FROM e WHERE (year * 4 + quarter) - (filed_year * 4 + filed_quarter) > 0
