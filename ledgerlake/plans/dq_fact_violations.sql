-- Row-level fact rows breaking a declared fact check, one row per rule.
WITH f0 AS (
  WITH n AS (
    SELECT adsh, tag, COALESCE(value, -1) AS value,
           CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(substr(source_file, 1, 4) AS INTEGER) END AS year, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(right(source_file, 1) AS INTEGER) END AS quarter
    FROM fs_num),
  p AS (
    SELECT adsh, tag, stmt, plabel,
           CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(substr(source_file, 1, 4) AS INTEGER) END AS year, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(right(source_file, 1) AS INTEGER) END AS quarter
    FROM fs_pre WHERE stmt IN ('BS', 'IS', 'CF'))
  SELECT n.adsh, n.tag, n.value, p.stmt, p.plabel, n.year, n.quarter
  FROM n JOIN p
    ON n.adsh = p.adsh AND n.tag = p.tag
   AND n.year IS NOT DISTINCT FROM p.year AND n.quarter IS NOT DISTINCT FROM p.quarter),
f AS (
  SELECT CASE stmt WHEN 'BS' THEN 'fact_balance_sheet' WHEN 'IS' THEN 'fact_income_statement'
              WHEN 'CF' THEN 'fact_cash_flow' END AS fact_table, * FROM f0),
dup AS (SELECT adsh FROM f WHERE fact_table = 'fact_balance_sheet' GROUP BY adsh HAVING COUNT(*) > 1)
SELECT fact_table, adsh, tag, value, stmt, plabel, year, quarter, 'adsh_not_null' AS rule FROM f WHERE adsh IS NULL
UNION ALL
SELECT fact_table, adsh, tag, value, stmt, plabel, year, quarter, 'value_not_null' AS rule FROM f WHERE value IS NULL
UNION ALL
SELECT fact_table, adsh, tag, value, stmt, plabel, year, quarter, 'tag_not_null' AS rule FROM f WHERE tag IS NULL AND fact_table = 'fact_balance_sheet'
UNION ALL
SELECT fact_table, adsh, tag, value, stmt, plabel, year, quarter, 'adsh_unique' AS rule FROM f WHERE fact_table = 'fact_balance_sheet' AND adsh IN (SELECT adsh FROM dup)
