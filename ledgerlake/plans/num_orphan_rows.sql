-- Number rows whose adsh is in no submission row; a null adsh counts as missing.
SELECT adsh, tag, version, ddate, qtrs, uom, segments, coreg, value, footnote, source_file FROM fs_num
WHERE NOT COALESCE(adsh IN (SELECT adsh FROM fs_sub WHERE adsh IS NOT NULL), FALSE)
