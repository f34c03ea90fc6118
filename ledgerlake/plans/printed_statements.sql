-- Statement lines as printed, each with the values at the filing's own date.
WITH n AS (SELECT *, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(substr(source_file, 1, 4) || right(source_file, 1) AS INTEGER) ELSE -1 END AS pk FROM fs_num WHERE segments IS NULL AND coreg IS NULL AND value IS NOT NULL),
s AS (SELECT *, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(substr(source_file, 1, 4) || right(source_file, 1) AS INTEGER) ELSE -1 END AS pk FROM fs_sub),
p AS (SELECT *, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(substr(source_file, 1, 4) AS INTEGER) END AS year, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(right(source_file, 1) AS INTEGER) END AS quarter, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(substr(source_file, 1, 4) || right(source_file, 1) AS INTEGER) ELSE -1 END AS pk FROM fs_pre WHERE stmt IN ('BS', 'IS', 'CF'))
SELECT DISTINCT p.adsh, s.cik, s.name AS company_name, s.period AS report_date, p.stmt AS statement_type, p.report, p.line, p.tag,
       p.plabel, n.uom AS unit_of_measure, n.qtrs, CASE WHEN p.negating = 1 THEN -n.value ELSE n.value END AS printed_value,
       p.year, p.quarter
FROM p JOIN s ON p.adsh = s.adsh AND p.pk = s.pk
LEFT JOIN n ON n.adsh = p.adsh AND n.pk = p.pk AND n.tag = p.tag AND n.version = p.version AND n.ddate = s.period
