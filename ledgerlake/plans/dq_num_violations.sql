-- Number rows breaking a declared number check, one row per broken rule.
WITH n AS (
  SELECT *, adsh IN (SELECT adsh FROM fs_sub WHERE adsh IS NOT NULL) AS in_sub FROM fs_num)
SELECT adsh, tag, version, ddate, qtrs, uom, segments, coreg, value, footnote, source_file, 'adsh_not_null' AS rule FROM n WHERE adsh IS NULL
UNION ALL
SELECT adsh, tag, version, ddate, qtrs, uom, segments, coreg, value, footnote, source_file, 'tag_not_null' AS rule FROM n WHERE tag IS NULL
UNION ALL
SELECT adsh, tag, version, ddate, qtrs, uom, segments, coreg, value, footnote, source_file, 'ddate_not_null' AS rule FROM n WHERE ddate IS NULL
UNION ALL
SELECT adsh, tag, version, ddate, qtrs, uom, segments, coreg, value, footnote, source_file, 'uom_not_null' AS rule FROM n WHERE uom IS NULL
UNION ALL
SELECT adsh, tag, version, ddate, qtrs, uom, segments, coreg, value, footnote, source_file, 'qtrs_min' AS rule FROM n WHERE qtrs < 0
UNION ALL
SELECT adsh, tag, version, ddate, qtrs, uom, segments, coreg, value, footnote, source_file, 'ddate_width' AS rule FROM n WHERE ddate IS NOT NULL AND length(CAST(ddate AS VARCHAR)) <> 8
UNION ALL
SELECT adsh, tag, version, ddate, qtrs, uom, segments, coreg, value, footnote, source_file, 'adsh_in_sub' AS rule FROM n WHERE NOT COALESCE(in_sub, FALSE)
