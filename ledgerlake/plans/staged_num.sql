-- Numbers with missing values set to -1 and missing footnotes to 'nan'.
SELECT adsh, tag, version, ddate, qtrs, uom, segments, coreg, COALESCE(value, -1) AS value,
       COALESCE(footnote, 'nan') AS footnote, source_file
FROM fs_num
