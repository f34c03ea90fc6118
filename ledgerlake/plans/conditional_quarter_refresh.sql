-- Per landed bucket and period: skip, load or incomplete.
WITH c AS (
  WITH r AS (
    SELECT bucket, CAST(regexp_extract(key, '^raw/([0-9]{4})/q([1-4])/(.*)$', 1) AS INTEGER) AS year,
           CAST(regexp_extract(key, '^raw/([0-9]{4})/q([1-4])/(.*)$', 2) AS INTEGER) AS quarter,
           regexp_extract(key, '^raw/([0-9]{4})/q([1-4])/(.*)$', 3) AS file
    FROM store_listing WHERE regexp_matches(key, '^raw/([0-9]{4})/q([1-4])/(.*)$')),
  g AS (
    SELECT bucket, year, quarter,
           list_sort(list_distinct(list(CASE WHEN file IN ('num.txt', 'pre.txt', 'sub.txt', 'tag.txt')
                                             THEN replace(file, '.txt', '') END))) AS present
    FROM r GROUP BY ALL)
  SELECT bucket, year, quarter, present,
         list_filter(['num', 'pre', 'sub', 'tag'], lambda k: NOT list_contains(present, k)) AS missing,
         len(list_filter(['num', 'pre', 'sub', 'tag'], lambda k: NOT list_contains(present, k))) = 0 AS complete
  FROM g),
o AS (
  SELECT bucket, CAST(regexp_extract(key, '^parquet/(num|pre|sub|tag)/year=([0-9]{4})/quarter=([1-4])/(.*)$', 2) AS INTEGER) AS year,
         CAST(regexp_extract(key, '^parquet/(num|pre|sub|tag)/year=([0-9]{4})/quarter=([1-4])/(.*)$', 3) AS INTEGER) AS quarter,
         COUNT(DISTINCT regexp_extract(key, '^parquet/(num|pre|sub|tag)/year=([0-9]{4})/quarter=([1-4])/(.*)$', 1)) AS n_out
  FROM store_listing WHERE regexp_matches(key, '^parquet/(num|pre|sub|tag)/year=([0-9]{4})/quarter=([1-4])/(.*)$')
  GROUP BY ALL),
a AS (
  SELECT c.bucket, c.year, c.quarter,
         CASE WHEN COALESCE(o.n_out, 0) = 4 THEN 'skip' WHEN c.complete THEN 'load' ELSE 'incomplete' END AS action
  FROM c LEFT JOIN o USING (bucket, year, quarter))
SELECT * FROM a
