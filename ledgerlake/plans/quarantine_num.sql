-- Every number row with the sorted names of the number checks it fails.
WITH n AS (
  SELECT *, adsh IN (SELECT adsh FROM fs_sub WHERE adsh IS NOT NULL) AS in_sub FROM fs_num)
SELECT adsh, tag, version, ddate, qtrs, uom, segments, coreg, value, footnote, source_file,
  list_sort(list_filter([
    CASE WHEN adsh IS NULL THEN 'adsh_not_null' END,
    CASE WHEN tag IS NULL THEN 'tag_not_null' END,
    CASE WHEN ddate IS NULL THEN 'ddate_not_null' END,
    CASE WHEN uom IS NULL THEN 'uom_not_null' END,
    CASE WHEN qtrs < 0 THEN 'qtrs_min' END,
    CASE WHEN ddate IS NOT NULL AND length(CAST(ddate AS VARCHAR)) <> 8 THEN 'ddate_width' END,
    CASE WHEN NOT COALESCE(in_sub, FALSE) THEN 'adsh_in_sub' END], lambda x: x IS NOT NULL)) AS failed_rules
FROM n
