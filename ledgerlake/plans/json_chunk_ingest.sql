-- Raw records loaded back from JSON chunks, once per section view.
WITH k AS (
  SELECT archive, member, line_no, regexp_replace(line, '\r$', '') AS text,
         regexp_extract(member, '^(num|pre|sub|tag)\.txt$', 1) AS kind,
         CAST(NULLIF(regexp_extract(archive, '([0-9]{4})_Q([1-4])\.zip$', 1), '') AS INTEGER) AS year,
         CAST(NULLIF(regexp_extract(archive, '([0-9]{4})_Q([1-4])\.zip$', 2), '') AS INTEGER) AS quarter
  FROM tsv_lines WHERE member IN ('num.txt', 'pre.txt', 'sub.txt', 'tag.txt')),
d AS (SELECT *, string_split(text, chr(9)) AS f FROM k WHERE line_no > 0 AND text <> ''),
h AS (SELECT archive, member, kind, year, quarter, string_split(text, chr(9)) AS header FROM k WHERE line_no = 0),
b AS (SELECT d.*, h.header FROM d JOIN h USING (archive, member)),
o AS (
  SELECT archive, kind, year, quarter, line_no,
         CAST(to_json(MAP(list_distinct(header), list_transform(list_distinct(header),
              lambda x: NULLIF(f[list_position(header, x)], '')))) AS VARCHAR) AS record
  FROM b)
SELECT 'Balance Sheet' AS section_type, kind, year, quarter, archive, line_no, record FROM o
UNION ALL SELECT 'Cash Flow', kind, year, quarter, archive, line_no, record FROM o
UNION ALL SELECT 'Income Statement', kind, year, quarter, archive, line_no, record FROM o
