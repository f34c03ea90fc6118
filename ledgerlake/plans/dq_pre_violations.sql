-- Presentation rows breaking a declared presentation check, one row per rule.
SELECT *, 'adsh_not_null' AS rule FROM fs_pre WHERE adsh IS NULL
UNION ALL
SELECT *, 'report_not_null' AS rule FROM fs_pre WHERE report IS NULL
UNION ALL
SELECT *, 'line_not_null' AS rule FROM fs_pre WHERE line IS NULL
UNION ALL
SELECT *, 'tag_not_null' AS rule FROM fs_pre WHERE tag IS NULL
UNION ALL
SELECT *, 'version_not_null' AS rule FROM fs_pre WHERE version IS NULL
UNION ALL
SELECT *, 'stmt_accepted' AS rule FROM fs_pre WHERE stmt IS NOT NULL AND stmt NOT IN ('BS', 'IS', 'CF', 'EQ', 'CI', 'UN', 'CP', 'SI')
UNION ALL
SELECT *, 'inpth_accepted' AS rule FROM fs_pre WHERE inpth IS NOT NULL AND inpth NOT IN (0, 1)
UNION ALL
SELECT *, 'plabel_length' AS rule FROM fs_pre WHERE plabel IS NOT NULL AND (length(plabel) < 1 OR length(plabel) > 512)
