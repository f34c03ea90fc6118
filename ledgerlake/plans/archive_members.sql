-- Members of each archive and the required data files missing or extra.
WITH m AS (SELECT archive, list_sort(list_distinct(list(member))) AS members FROM tsv_lines GROUP BY archive)
SELECT archive,
       CAST(NULLIF(regexp_extract(archive, '([0-9]{4})_Q([1-4])\.zip$', 1), '') AS INTEGER) AS year,
       CAST(NULLIF(regexp_extract(archive, '([0-9]{4})_Q([1-4])\.zip$', 2), '') AS INTEGER) AS quarter,
       members,
       list_sort(list_filter(['num.txt', 'pre.txt', 'sub.txt', 'tag.txt'], lambda x: NOT list_contains(members, x))) AS missing,
       list_sort(list_filter(members, lambda x: x NOT IN ('num.txt', 'pre.txt', 'sub.txt', 'tag.txt'))) AS extra,
       len(list_filter(['num.txt', 'pre.txt', 'sub.txt', 'tag.txt'], lambda x: NOT list_contains(members, x))) = 0 AS complete
FROM m
