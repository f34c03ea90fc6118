-- Values of every concept from the latest delivery of each filing.
WITH n AS (SELECT *, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(substr(source_file, 1, 4) AS INTEGER) END AS year, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(right(source_file, 1) AS INTEGER) END AS quarter, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(substr(source_file, 1, 4) || right(source_file, 1) AS INTEGER) ELSE -1 END AS pk FROM fs_num),
s AS (SELECT *, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(substr(source_file, 1, 4) || right(source_file, 1) AS INTEGER) ELSE -1 END AS pk FROM fs_sub),
h AS (
  SELECT DISTINCT s.cik, s.name AS company_name, n.tag, n.uom AS unit_of_measure, n.ddate AS report_date, n.qtrs,
         n.adsh, s.filed AS filing_date, n.year, n.quarter, n.value
  FROM n JOIN s ON n.adsh = s.adsh
  WHERE n.pk = (SELECT max(pk) FROM n AS o WHERE o.adsh = n.adsh) AND s.pk = (SELECT max(pk) FROM s AS o WHERE o.adsh = s.adsh)
    AND n.segments IS NULL AND n.coreg IS NULL AND n.tag IS NOT NULL AND n.ddate IS NOT NULL AND n.value IS NOT NULL)
SELECT * FROM h
