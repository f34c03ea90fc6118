-- Taxonomy rows breaking a declared tag check, one row per rule.
SELECT *, 'tag_not_null' AS rule FROM fs_tag WHERE tag IS NULL
UNION ALL
SELECT *, 'version_not_null' AS rule FROM fs_tag WHERE version IS NULL
UNION ALL
SELECT *, 'custom_not_null' AS rule FROM fs_tag WHERE custom IS NULL
UNION ALL
SELECT *, 'abstract_not_null' AS rule FROM fs_tag WHERE abstract IS NULL
UNION ALL
SELECT *, 'datatype_not_null' AS rule FROM fs_tag WHERE datatype IS NULL
UNION ALL
SELECT *, 'iord_not_null' AS rule FROM fs_tag WHERE iord IS NULL
UNION ALL
SELECT *, 'tlabel_not_null' AS rule FROM fs_tag WHERE tlabel IS NULL
UNION ALL
SELECT *, 'custom_accepted' AS rule FROM fs_tag WHERE custom IS NOT NULL AND custom NOT IN (0, 1)
UNION ALL
SELECT *, 'abstract_accepted' AS rule FROM fs_tag WHERE abstract IS NOT NULL AND abstract NOT IN (0, 1)
UNION ALL
SELECT *, 'iord_accepted' AS rule FROM fs_tag WHERE iord IS NOT NULL AND iord NOT IN ('I', 'D')
UNION ALL
SELECT *, 'crdr_accepted' AS rule FROM fs_tag WHERE crdr IS NOT NULL AND crdr NOT IN ('C', 'D')
UNION ALL
SELECT *, 'datatype_accepted' AS rule FROM fs_tag WHERE datatype IS NOT NULL AND datatype NOT IN ('monetary', 'shares', 'perShare', 'percent', 'integer', 'decimal', 'area', 'pure', 'mass', 'monetaryPerVolume')
