-- Presentation positions held by more than one row; null keys group like values.
SELECT adsh, report, line, COUNT(*) AS row_count FROM fs_pre GROUP BY adsh, report, line HAVING COUNT(*) > 1
