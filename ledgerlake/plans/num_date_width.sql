-- Number rows whose ddate does not print as eight characters (null passes).
SELECT adsh, tag, version, ddate, qtrs, uom, segments, coreg, value, footnote, source_file FROM fs_num
WHERE ddate IS NOT NULL AND length(CAST(ddate AS VARCHAR)) <> 8
