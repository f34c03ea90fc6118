-- All-string raw records: one per data line, fields split at tabs, empty fields null.
WITH k AS (
  SELECT archive, member, line_no, regexp_replace(line, '\r$', '') AS text,
         regexp_extract(member, '^(num|pre|sub|tag)\.txt$', 1) AS kind,
         CAST(NULLIF(regexp_extract(archive, '([0-9]{4})_Q([1-4])\.zip$', 1), '') AS INTEGER) AS year,
         CAST(NULLIF(regexp_extract(archive, '([0-9]{4})_Q([1-4])\.zip$', 2), '') AS INTEGER) AS quarter
  FROM tsv_lines WHERE member IN ('num.txt', 'pre.txt', 'sub.txt', 'tag.txt')),
d AS (SELECT *, string_split(text, chr(9)) AS f FROM k WHERE line_no > 0 AND text <> ''),
h AS (SELECT archive, member, kind, year, quarter, string_split(text, chr(9)) AS header FROM k WHERE line_no = 0)
SELECT archive, kind, year, quarter, line_no, CAST(len(f) AS INTEGER) AS n_fields,
       list_transform(f, lambda x: NULLIF(x, '')) AS fields
FROM d
