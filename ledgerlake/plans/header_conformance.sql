-- Header of each data file against the expected columns of its kind.
WITH k AS (
  SELECT archive, member, line_no, regexp_replace(line, '\r$', '') AS text,
         regexp_extract(member, '^(num|pre|sub|tag)\.txt$', 1) AS kind,
         CAST(NULLIF(regexp_extract(archive, '([0-9]{4})_Q([1-4])\.zip$', 1), '') AS INTEGER) AS year,
         CAST(NULLIF(regexp_extract(archive, '([0-9]{4})_Q([1-4])\.zip$', 2), '') AS INTEGER) AS quarter
  FROM tsv_lines WHERE member IN ('num.txt', 'pre.txt', 'sub.txt', 'tag.txt')),
d AS (SELECT *, string_split(text, chr(9)) AS f FROM k WHERE line_no > 0 AND text <> ''),
h AS (SELECT archive, member, kind, year, quarter, string_split(text, chr(9)) AS header FROM k WHERE line_no = 0),
c AS (
  SELECT archive, member, header, CASE kind WHEN 'num' THEN ['adsh', 'tag', 'version', 'ddate', 'qtrs', 'uom', 'segments', 'coreg', 'value', 'footnote'] WHEN 'pre' THEN ['adsh', 'report', 'line', 'stmt', 'inpth', 'rfile', 'tag', 'version', 'plabel', 'negating'] WHEN 'sub' THEN ['adsh', 'cik', 'name', 'sic', 'countryba', 'stprba', 'cityba', 'zipba', 'bas1', 'bas2', 'baph', 'countryma', 'stprma', 'cityma', 'zipma', 'mas1', 'mas2', 'countryinc', 'stprinc', 'ein', 'former', 'changed', 'afs', 'wksi', 'fye', 'form', 'period', 'fy', 'fp', 'filed', 'accepted', 'prevrpt', 'detail', 'instance', 'nciks', 'aciks'] WHEN 'tag' THEN ['tag', 'version', 'custom', 'abstract', 'datatype', 'iord', 'crdr', 'tlabel', 'doc'] END AS exp_all, CASE kind WHEN 'num' THEN ['adsh', 'tag', 'version', 'ddate', 'qtrs', 'uom', 'coreg', 'value', 'footnote'] WHEN 'pre' THEN ['adsh', 'report', 'line', 'stmt', 'inpth', 'rfile', 'tag', 'version', 'plabel', 'negating'] WHEN 'sub' THEN ['adsh', 'cik', 'name', 'sic', 'countryba', 'stprba', 'cityba', 'zipba', 'bas1', 'bas2', 'baph', 'countryma', 'stprma', 'cityma', 'zipma', 'mas1', 'mas2', 'countryinc', 'stprinc', 'ein', 'former', 'changed', 'afs', 'wksi', 'fye', 'form', 'period', 'fy', 'fp', 'filed', 'accepted', 'prevrpt', 'detail', 'instance', 'nciks', 'aciks'] WHEN 'tag' THEN ['tag', 'version', 'custom', 'abstract', 'datatype', 'iord', 'crdr', 'tlabel', 'doc'] END AS exp_req FROM h),
r AS (
  SELECT archive, member,
         list_sort(list_filter(exp_req, lambda x: NOT list_contains(header, x))) AS missing,
         list_sort(list_distinct(list_filter(header, lambda x: NOT list_contains(exp_all, x)))) AS unexpected,
         list_sort(list_filter(list_distinct(header), lambda x: len(list_filter(header, lambda y: y = x)) > 1)) AS repeated
  FROM c)
SELECT archive, member, missing, unexpected, repeated,
       len(missing) = 0 AND len(unexpected) = 0 AND len(repeated) = 0 AS conforms
FROM r
