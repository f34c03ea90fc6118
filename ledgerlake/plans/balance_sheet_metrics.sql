-- Each balance-sheet fact row with its filing total and its share of that total in percent.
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
t AS (SELECT adsh, year, quarter, SUM(value) AS total_value FROM f GROUP BY adsh, year, quarter)
SELECT f.adsh, f.tag, f.value, f.stmt, f.plabel, f.year, f.quarter, t.total_value,
       CASE WHEN t.total_value <> 0 THEN CAST(f.value AS DOUBLE) / CAST(t.total_value AS DOUBLE) * 100 END
         AS percentage_of_total
FROM f JOIN t ON f.adsh = t.adsh AND f.year IS NOT DISTINCT FROM t.year
             AND f.quarter IS NOT DISTINCT FROM t.quarter
