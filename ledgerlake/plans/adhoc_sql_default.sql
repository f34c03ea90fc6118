-- The default ad-hoc query: balance-sheet facts, filings and total value per period since 2009.
WITH f AS (
  WITH n AS (
    SELECT adsh, tag, COALESCE(value, -1) AS value,
           CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(substr(source_file, 1, 4) AS INTEGER) END AS year, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(right(source_file, 1) AS INTEGER) END AS quarter
    FROM fs_num),
  p AS (
    SELECT adsh, tag, stmt, plabel,
           CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(substr(source_file, 1, 4) AS INTEGER) END AS year, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(right(source_file, 1) AS INTEGER) END AS quarter
    FROM fs_pre WHERE stmt IN ('BS'))
  SELECT n.adsh, n.tag, n.value, p.stmt, p.plabel, n.year, n.quarter
  FROM n JOIN p
    ON n.adsh = p.adsh AND n.tag = p.tag
   AND n.year IS NOT DISTINCT FROM p.year AND n.quarter IS NOT DISTINCT FROM p.quarter
)
SELECT year, quarter, COUNT(*) AS n_facts, COUNT(DISTINCT adsh) AS n_filings, SUM(value) AS total_value
FROM f WHERE year >= 2009 GROUP BY year, quarter
