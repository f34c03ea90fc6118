-- Label, users and undefined numbers of every reported concept.
WITH t AS (SELECT *, CASE WHEN regexp_full_match(source_file, '[0-9]{4}[_/]?[qQ]?[1-4]') THEN CAST(substr(source_file, 1, 4) || right(source_file, 1) AS INTEGER) ELSE -1 END AS pk FROM fs_tag)
SELECT n.tag,
       (SELECT tlabel FROM t WHERE t.tag = n.tag AND tlabel IS NOT NULL ORDER BY pk DESC, tlabel LIMIT 1) AS label,
       (SELECT count(DISTINCT s.cik) FROM fs_sub s JOIN fs_num m ON s.adsh = m.adsh WHERE m.tag = n.tag) AS n_companies,
       count(DISTINCT n.adsh) AS n_filings, count(*) AS n_numbers,
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM fs_tag d WHERE d.tag = n.tag AND d.version = n.version)) AS n_undefined
FROM fs_num n WHERE n.tag IS NOT NULL GROUP BY n.tag
