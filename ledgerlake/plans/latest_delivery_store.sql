-- Rows delivered, superseded, repeated and kept, per table and period.
WITH num_rows AS (SELECT *, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(substr(source_file, 1, 4) AS INTEGER) END AS year, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(right(source_file, 1) AS INTEGER) END AS quarter, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(substr(source_file, 1, 4) || right(source_file, 1) AS INTEGER) ELSE -1 END AS pk FROM fs_num),
num_newest AS (SELECT adsh, max(pk) AS newest FROM num_rows GROUP BY ALL),
num_marked AS (SELECT r.*, coalesce(r.pk < o.newest, false) AS old FROM num_rows r LEFT JOIN num_newest o ON o.adsh = r.adsh),
num_kept AS (SELECT year, quarter, count(*) AS n FROM (SELECT DISTINCT * FROM num_marked WHERE NOT old) GROUP BY ALL),
num_all AS (SELECT year, quarter, count(*) AS n, count(*) FILTER (old) AS old FROM num_marked GROUP BY ALL),
sub_rows AS (SELECT *, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(substr(source_file, 1, 4) AS INTEGER) END AS year, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(right(source_file, 1) AS INTEGER) END AS quarter, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(substr(source_file, 1, 4) || right(source_file, 1) AS INTEGER) ELSE -1 END AS pk FROM fs_sub),
sub_newest AS (SELECT adsh, max(pk) AS newest FROM sub_rows GROUP BY ALL),
sub_marked AS (SELECT r.*, coalesce(r.pk < o.newest, false) AS old FROM sub_rows r LEFT JOIN sub_newest o ON o.adsh = r.adsh),
sub_kept AS (SELECT year, quarter, count(*) AS n FROM (SELECT DISTINCT * FROM sub_marked WHERE NOT old) GROUP BY ALL),
sub_all AS (SELECT year, quarter, count(*) AS n, count(*) FILTER (old) AS old FROM sub_marked GROUP BY ALL),
pre_rows AS (SELECT *, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(substr(source_file, 1, 4) AS INTEGER) END AS year, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(right(source_file, 1) AS INTEGER) END AS quarter, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(substr(source_file, 1, 4) || right(source_file, 1) AS INTEGER) ELSE -1 END AS pk FROM fs_pre),
pre_newest AS (SELECT adsh, max(pk) AS newest FROM pre_rows GROUP BY ALL),
pre_marked AS (SELECT r.*, coalesce(r.pk < o.newest, false) AS old FROM pre_rows r LEFT JOIN pre_newest o ON o.adsh = r.adsh),
pre_kept AS (SELECT year, quarter, count(*) AS n FROM (SELECT DISTINCT * FROM pre_marked WHERE NOT old) GROUP BY ALL),
pre_all AS (SELECT year, quarter, count(*) AS n, count(*) FILTER (old) AS old FROM pre_marked GROUP BY ALL),
tag_rows AS (SELECT *, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(substr(source_file, 1, 4) AS INTEGER) END AS year, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(right(source_file, 1) AS INTEGER) END AS quarter, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(substr(source_file, 1, 4) || right(source_file, 1) AS INTEGER) ELSE -1 END AS pk FROM fs_tag),
tag_newest AS (SELECT tag, version, max(pk) AS newest FROM tag_rows GROUP BY ALL),
tag_marked AS (SELECT r.*, coalesce(r.pk < o.newest, false) AS old FROM tag_rows r LEFT JOIN tag_newest o ON o.tag = r.tag AND o.version = r.version),
tag_kept AS (SELECT year, quarter, count(*) AS n FROM (SELECT DISTINCT * FROM tag_marked WHERE NOT old) GROUP BY ALL),
tag_all AS (SELECT year, quarter, count(*) AS n, count(*) FILTER (old) AS old FROM tag_marked GROUP BY ALL)
SELECT 'num' AS table_name, a.year, a.quarter, a.n AS n_rows, a.old AS n_superseded, a.n - a.old - coalesce(k.n, 0) AS n_copies, coalesce(k.n, 0) AS n_kept
FROM num_all a LEFT JOIN num_kept k ON a.year IS NOT DISTINCT FROM k.year AND a.quarter IS NOT DISTINCT FROM k.quarter
UNION ALL
SELECT 'sub' AS table_name, a.year, a.quarter, a.n AS n_rows, a.old AS n_superseded, a.n - a.old - coalesce(k.n, 0) AS n_copies, coalesce(k.n, 0) AS n_kept
FROM sub_all a LEFT JOIN sub_kept k ON a.year IS NOT DISTINCT FROM k.year AND a.quarter IS NOT DISTINCT FROM k.quarter
UNION ALL
SELECT 'pre' AS table_name, a.year, a.quarter, a.n AS n_rows, a.old AS n_superseded, a.n - a.old - coalesce(k.n, 0) AS n_copies, coalesce(k.n, 0) AS n_kept
FROM pre_all a LEFT JOIN pre_kept k ON a.year IS NOT DISTINCT FROM k.year AND a.quarter IS NOT DISTINCT FROM k.quarter
UNION ALL
SELECT 'tag' AS table_name, a.year, a.quarter, a.n AS n_rows, a.old AS n_superseded, a.n - a.old - coalesce(k.n, 0) AS n_copies, coalesce(k.n, 0) AS n_kept
FROM tag_all a LEFT JOIN tag_kept k ON a.year IS NOT DISTINCT FROM k.year AND a.quarter IS NOT DISTINCT FROM k.quarter
