-- Per bucket and period: the number of JSON output files.
SELECT bucket, CAST(regexp_extract(key, '^json/([0-9]{4})q([1-4])/(.*)$', 1) AS INTEGER) AS year,
       CAST(regexp_extract(key, '^json/([0-9]{4})q([1-4])/(.*)$', 2) AS INTEGER) AS quarter,
       COUNT(*) AS n_files
FROM store_listing WHERE regexp_matches(key, '^json/([0-9]{4})q([1-4])/(.*)$')
GROUP BY ALL
