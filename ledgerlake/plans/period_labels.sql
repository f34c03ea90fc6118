-- Every delivery label of the four filing tables with its period and row count.
WITH t AS (
  SELECT source_file FROM fs_sub UNION ALL SELECT source_file FROM fs_num
  UNION ALL SELECT source_file FROM fs_pre UNION ALL SELECT source_file FROM fs_tag)
SELECT source_file, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(substr(source_file, 1, 4) AS INTEGER) END AS year, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(right(source_file, 1) AS INTEGER) END AS quarter, COUNT(*) AS n_rows
FROM t GROUP BY source_file
