-- Submission rows breaking one of the 29 declared submission checks, one row per rule.
SELECT *, 'adsh_not_null' AS rule FROM fs_sub WHERE adsh IS NULL
UNION ALL
SELECT *, 'cik_not_null' AS rule FROM fs_sub WHERE cik IS NULL
UNION ALL
SELECT *, 'name_not_null' AS rule FROM fs_sub WHERE name IS NULL
UNION ALL
SELECT *, 'wksi_not_null' AS rule FROM fs_sub WHERE wksi IS NULL
UNION ALL
SELECT *, 'form_not_null' AS rule FROM fs_sub WHERE form IS NULL
UNION ALL
SELECT *, 'period_not_null' AS rule FROM fs_sub WHERE period IS NULL
UNION ALL
SELECT *, 'filed_not_null' AS rule FROM fs_sub WHERE filed IS NULL
UNION ALL
SELECT *, 'accepted_not_null' AS rule FROM fs_sub WHERE accepted IS NULL
UNION ALL
SELECT *, 'prevrpt_not_null' AS rule FROM fs_sub WHERE prevrpt IS NULL
UNION ALL
SELECT *, 'detail_not_null' AS rule FROM fs_sub WHERE detail IS NULL
UNION ALL
SELECT *, 'nciks_not_null' AS rule FROM fs_sub WHERE nciks IS NULL
UNION ALL
SELECT *, 'source_file_not_null' AS rule FROM fs_sub WHERE source_file IS NULL
UNION ALL
SELECT *, 'adsh_unique' AS rule FROM fs_sub WHERE adsh IN (SELECT adsh FROM fs_sub GROUP BY adsh HAVING COUNT(*) > 1)
UNION ALL
SELECT *, 'sic_range' AS rule FROM fs_sub WHERE sic IS NOT NULL AND (sic < 100 OR sic > 9999)
UNION ALL
SELECT *, 'fy_range' AS rule FROM fs_sub WHERE fy IS NOT NULL AND (fy < 1900 OR fy > 2100)
UNION ALL
SELECT *, 'nciks_range' AS rule FROM fs_sub WHERE nciks IS NOT NULL AND (nciks < 1)
UNION ALL
SELECT *, 'wksi_accepted' AS rule FROM fs_sub WHERE wksi IS NOT NULL AND wksi NOT IN (0, 1)
UNION ALL
SELECT *, 'prevrpt_accepted' AS rule FROM fs_sub WHERE prevrpt IS NOT NULL AND prevrpt NOT IN (0, 1)
UNION ALL
SELECT *, 'detail_accepted' AS rule FROM fs_sub WHERE detail IS NOT NULL AND detail NOT IN (0, 1)
UNION ALL
SELECT *, 'fp_accepted' AS rule FROM fs_sub WHERE fp IS NOT NULL AND fp NOT IN ('FY', 'Q1', 'Q2', 'Q3', 'Q4', 'H1', 'H2', 'M9', 'T1', 'T2', 'T3', 'M8', 'CY')
UNION ALL
SELECT *, 'countryba_pattern' AS rule FROM fs_sub WHERE countryba IS NOT NULL AND NOT regexp_full_match(CAST(countryba AS VARCHAR), '[A-Z]{2}')
UNION ALL
SELECT *, 'stprba_pattern' AS rule FROM fs_sub WHERE stprba IS NOT NULL AND NOT regexp_full_match(CAST(stprba AS VARCHAR), '[A-Z]{2}')
UNION ALL
SELECT *, 'stprinc_pattern' AS rule FROM fs_sub WHERE stprinc IS NOT NULL AND NOT regexp_full_match(CAST(stprinc AS VARCHAR), '[A-Z]{2}')
UNION ALL
SELECT *, 'countryinc_pattern' AS rule FROM fs_sub WHERE countryinc IS NOT NULL AND NOT regexp_full_match(CAST(countryinc AS VARCHAR), '[A-Z]{2,3}')
UNION ALL
SELECT *, 'zipba_pattern' AS rule FROM fs_sub WHERE zipba IS NOT NULL AND NOT regexp_full_match(CAST(zipba AS VARCHAR), '[0-9A-Za-z -]+')
UNION ALL
SELECT *, 'fye_pattern' AS rule FROM fs_sub WHERE fye IS NOT NULL AND NOT regexp_full_match(CAST(fye AS VARCHAR), '((0?[1-9]|1[0-2])[0-3][0-9])')
UNION ALL
SELECT *, 'period_pattern' AS rule FROM fs_sub WHERE period IS NOT NULL AND NOT regexp_full_match(CAST(period AS VARCHAR), '[0-9]{8}')
UNION ALL
SELECT *, 'filed_pattern' AS rule FROM fs_sub WHERE filed IS NOT NULL AND NOT regexp_full_match(CAST(filed AS VARCHAR), '[0-9]{8}')
UNION ALL
SELECT *, 'aciks_pattern' AS rule FROM fs_sub WHERE aciks IS NOT NULL AND NOT regexp_full_match(CAST(aciks AS VARCHAR), '[0-9 ]*')
