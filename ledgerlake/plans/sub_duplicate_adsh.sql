-- Accession numbers on more than one submission row.
SELECT adsh, COUNT(*) AS row_count FROM fs_sub GROUP BY adsh HAVING COUNT(*) > 1
