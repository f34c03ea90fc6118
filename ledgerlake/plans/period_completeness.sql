-- Per bucket and period with raw files: which of the four data files are present.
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
FROM g
