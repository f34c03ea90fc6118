-- Rows per filing table and period read from the delivery label.
WITH t AS (
  SELECT 'fs_sub' AS table_name, source_file FROM fs_sub
  UNION ALL SELECT 'fs_num', source_file FROM fs_num
  UNION ALL SELECT 'fs_pre', source_file FROM fs_pre
  UNION ALL SELECT 'fs_tag', source_file FROM fs_tag)
SELECT table_name, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(substr(source_file, 1, 4) AS INTEGER) END AS year, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(right(source_file, 1) AS INTEGER) END AS quarter, COUNT(*) AS row_count
FROM t GROUP BY ALL
