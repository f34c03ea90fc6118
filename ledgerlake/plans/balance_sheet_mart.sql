-- Balance-sheet mart: sum of values per the twelve mart columns and period.
WITH n AS (
  SELECT adsh, tag, uom, ddate, qtrs, value, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(substr(source_file, 1, 4) AS INTEGER) END AS year, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(right(source_file, 1) AS INTEGER) END AS quarter FROM fs_num),
s AS (
  SELECT adsh, cik, name, filed, fy, fp, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(substr(source_file, 1, 4) AS INTEGER) END AS year, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(right(source_file, 1) AS INTEGER) END AS quarter FROM fs_sub),
p AS (
  SELECT adsh, tag, stmt, plabel, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(substr(source_file, 1, 4) AS INTEGER) END AS year, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(right(source_file, 1) AS INTEGER) END AS quarter FROM fs_pre WHERE stmt IN ('BS')),
l AS (
  SELECT n.adsh, s.cik, s.name AS company_name, s.filed AS filing_date, s.fy AS fiscal_year,
         s.fp AS fiscal_period, n.tag, n.uom AS unit_of_measure, n.ddate AS report_date, n.qtrs,
         p.stmt AS statement_type, p.plabel, n.value, n.year, n.quarter
  FROM n
  JOIN s ON n.adsh = s.adsh AND n.year IS NOT DISTINCT FROM s.year AND n.quarter IS NOT DISTINCT FROM s.quarter
  JOIN p ON n.adsh = p.adsh AND n.tag = p.tag
        AND n.year IS NOT DISTINCT FROM p.year AND n.quarter IS NOT DISTINCT FROM p.quarter)
SELECT adsh, cik, company_name, filing_date, fiscal_year, fiscal_period, tag, unit_of_measure,
       report_date, qtrs, statement_type, plabel, year, quarter, SUM(value) AS total_value
FROM l
GROUP BY adsh, cik, company_name, filing_date, fiscal_year, fiscal_period, tag, unit_of_measure,
         report_date, qtrs, statement_type, plabel, year, quarter
