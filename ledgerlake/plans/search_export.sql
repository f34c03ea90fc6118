-- All balance-sheet facts of companies whose name contains 'inc', exported and read back as text.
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
   AND n.year IS NOT DISTINCT FROM p.year AND n.quarter IS NOT DISTINCT FROM p.quarter),
s AS (SELECT adsh, name, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(substr(source_file, 1, 4) AS INTEGER) END AS year, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(right(source_file, 1) AS INTEGER) END AS quarter FROM fs_sub),
m AS (
  SELECT s.name AS company_name, f.adsh, f.tag, f.value, f.stmt, f.plabel, f.year, f.quarter
  FROM f JOIN s ON f.adsh = s.adsh AND f.year IS NOT DISTINCT FROM s.year
               AND f.quarter IS NOT DISTINCT FROM s.quarter
  WHERE lower(s.name) LIKE lower('%inc%'))
SELECT NULLIF(company_name, '') AS company_name, NULLIF(adsh, '') AS adsh, NULLIF(tag, '') AS tag,
       CAST(value AS VARCHAR) AS value, NULLIF(stmt, '') AS stmt, NULLIF(plabel, '') AS plabel,
       CAST(year AS VARCHAR) AS year, CAST(quarter AS VARCHAR) AS quarter
FROM m
