-- Per (archive, member): data lines, ragged lines, numeric fields typed to null, unknown header names.
WITH k AS (
  SELECT archive, member, line_no, regexp_replace(line, '\r$', '') AS text,
         regexp_extract(member, '^(num|pre|sub|tag)\.txt$', 1) AS kind,
         CAST(NULLIF(regexp_extract(archive, '([0-9]{4})_Q([1-4])\.zip$', 1), '') AS INTEGER) AS year,
         CAST(NULLIF(regexp_extract(archive, '([0-9]{4})_Q([1-4])\.zip$', 2), '') AS INTEGER) AS quarter
  FROM tsv_lines WHERE member IN ('num.txt', 'pre.txt', 'sub.txt', 'tag.txt')),
d AS (SELECT *, string_split(text, chr(9)) AS f FROM k WHERE line_no > 0 AND text <> ''),
h AS (SELECT archive, member, kind, year, quarter, string_split(text, chr(9)) AS header FROM k WHERE line_no = 0),
b AS (SELECT d.archive, d.member, d.kind, d.line_no, d.f, h.header FROM d JOIN h USING (archive, member)),
cells AS (
  SELECT archive, member, line_no, 'ddate' AS column_name, NULLIF(CASE WHEN list_position(header, 'ddate') IS NOT NULL THEN f[list_position(header, 'ddate')] END, '') AS raw_value, CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'ddate') IS NOT NULL THEN f[list_position(header, 'ddate')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'ddate') IS NOT NULL THEN f[list_position(header, 'ddate')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'ddate') IS NOT NULL THEN f[list_position(header, 'ddate')] END, '')) AS DECIMAL(38,10)) AS BIGINT) END AS typed FROM b WHERE kind = 'num'
  UNION ALL
  SELECT archive, member, line_no, 'qtrs' AS column_name, NULLIF(CASE WHEN list_position(header, 'qtrs') IS NOT NULL THEN f[list_position(header, 'qtrs')] END, '') AS raw_value, CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'qtrs') IS NOT NULL THEN f[list_position(header, 'qtrs')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'qtrs') IS NOT NULL THEN f[list_position(header, 'qtrs')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'qtrs') IS NOT NULL THEN f[list_position(header, 'qtrs')] END, '')) AS DECIMAL(38,10)) AS BIGINT) END AS typed FROM b WHERE kind = 'num'
  UNION ALL
  SELECT archive, member, line_no, 'value' AS column_name, NULLIF(CASE WHEN list_position(header, 'value') IS NOT NULL THEN f[list_position(header, 'value')] END, '') AS raw_value, TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'value') IS NOT NULL THEN f[list_position(header, 'value')] END, '')) AS DECIMAL(38,10)) AS typed FROM b WHERE kind = 'num'
  UNION ALL
  SELECT archive, member, line_no, 'report' AS column_name, NULLIF(CASE WHEN list_position(header, 'report') IS NOT NULL THEN f[list_position(header, 'report')] END, '') AS raw_value, CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'report') IS NOT NULL THEN f[list_position(header, 'report')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'report') IS NOT NULL THEN f[list_position(header, 'report')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'report') IS NOT NULL THEN f[list_position(header, 'report')] END, '')) AS DECIMAL(38,10)) AS BIGINT) END AS typed FROM b WHERE kind = 'pre'
  UNION ALL
  SELECT archive, member, line_no, 'line' AS column_name, NULLIF(CASE WHEN list_position(header, 'line') IS NOT NULL THEN f[list_position(header, 'line')] END, '') AS raw_value, CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'line') IS NOT NULL THEN f[list_position(header, 'line')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'line') IS NOT NULL THEN f[list_position(header, 'line')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'line') IS NOT NULL THEN f[list_position(header, 'line')] END, '')) AS DECIMAL(38,10)) AS BIGINT) END AS typed FROM b WHERE kind = 'pre'
  UNION ALL
  SELECT archive, member, line_no, 'inpth' AS column_name, NULLIF(CASE WHEN list_position(header, 'inpth') IS NOT NULL THEN f[list_position(header, 'inpth')] END, '') AS raw_value, CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'inpth') IS NOT NULL THEN f[list_position(header, 'inpth')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'inpth') IS NOT NULL THEN f[list_position(header, 'inpth')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'inpth') IS NOT NULL THEN f[list_position(header, 'inpth')] END, '')) AS DECIMAL(38,10)) AS INTEGER) END AS typed FROM b WHERE kind = 'pre'
  UNION ALL
  SELECT archive, member, line_no, 'negating' AS column_name, NULLIF(CASE WHEN list_position(header, 'negating') IS NOT NULL THEN f[list_position(header, 'negating')] END, '') AS raw_value, CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'negating') IS NOT NULL THEN f[list_position(header, 'negating')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'negating') IS NOT NULL THEN f[list_position(header, 'negating')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'negating') IS NOT NULL THEN f[list_position(header, 'negating')] END, '')) AS DECIMAL(38,10)) AS INTEGER) END AS typed FROM b WHERE kind = 'pre'
  UNION ALL
  SELECT archive, member, line_no, 'cik' AS column_name, NULLIF(CASE WHEN list_position(header, 'cik') IS NOT NULL THEN f[list_position(header, 'cik')] END, '') AS raw_value, CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'cik') IS NOT NULL THEN f[list_position(header, 'cik')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'cik') IS NOT NULL THEN f[list_position(header, 'cik')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'cik') IS NOT NULL THEN f[list_position(header, 'cik')] END, '')) AS DECIMAL(38,10)) AS BIGINT) END AS typed FROM b WHERE kind = 'sub'
  UNION ALL
  SELECT archive, member, line_no, 'sic' AS column_name, NULLIF(CASE WHEN list_position(header, 'sic') IS NOT NULL THEN f[list_position(header, 'sic')] END, '') AS raw_value, CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'sic') IS NOT NULL THEN f[list_position(header, 'sic')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'sic') IS NOT NULL THEN f[list_position(header, 'sic')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'sic') IS NOT NULL THEN f[list_position(header, 'sic')] END, '')) AS DECIMAL(38,10)) AS BIGINT) END AS typed FROM b WHERE kind = 'sub'
  UNION ALL
  SELECT archive, member, line_no, 'ein' AS column_name, NULLIF(CASE WHEN list_position(header, 'ein') IS NOT NULL THEN f[list_position(header, 'ein')] END, '') AS raw_value, CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'ein') IS NOT NULL THEN f[list_position(header, 'ein')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'ein') IS NOT NULL THEN f[list_position(header, 'ein')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'ein') IS NOT NULL THEN f[list_position(header, 'ein')] END, '')) AS DECIMAL(38,10)) AS BIGINT) END AS typed FROM b WHERE kind = 'sub'
  UNION ALL
  SELECT archive, member, line_no, 'changed' AS column_name, NULLIF(CASE WHEN list_position(header, 'changed') IS NOT NULL THEN f[list_position(header, 'changed')] END, '') AS raw_value, CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'changed') IS NOT NULL THEN f[list_position(header, 'changed')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'changed') IS NOT NULL THEN f[list_position(header, 'changed')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'changed') IS NOT NULL THEN f[list_position(header, 'changed')] END, '')) AS DECIMAL(38,10)) AS BIGINT) END AS typed FROM b WHERE kind = 'sub'
  UNION ALL
  SELECT archive, member, line_no, 'wksi' AS column_name, NULLIF(CASE WHEN list_position(header, 'wksi') IS NOT NULL THEN f[list_position(header, 'wksi')] END, '') AS raw_value, CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'wksi') IS NOT NULL THEN f[list_position(header, 'wksi')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'wksi') IS NOT NULL THEN f[list_position(header, 'wksi')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'wksi') IS NOT NULL THEN f[list_position(header, 'wksi')] END, '')) AS DECIMAL(38,10)) AS INTEGER) END AS typed FROM b WHERE kind = 'sub'
  UNION ALL
  SELECT archive, member, line_no, 'fye' AS column_name, NULLIF(CASE WHEN list_position(header, 'fye') IS NOT NULL THEN f[list_position(header, 'fye')] END, '') AS raw_value, CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'fye') IS NOT NULL THEN f[list_position(header, 'fye')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'fye') IS NOT NULL THEN f[list_position(header, 'fye')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'fye') IS NOT NULL THEN f[list_position(header, 'fye')] END, '')) AS DECIMAL(38,10)) AS BIGINT) END AS typed FROM b WHERE kind = 'sub'
  UNION ALL
  SELECT archive, member, line_no, 'period' AS column_name, NULLIF(CASE WHEN list_position(header, 'period') IS NOT NULL THEN f[list_position(header, 'period')] END, '') AS raw_value, CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'period') IS NOT NULL THEN f[list_position(header, 'period')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'period') IS NOT NULL THEN f[list_position(header, 'period')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'period') IS NOT NULL THEN f[list_position(header, 'period')] END, '')) AS DECIMAL(38,10)) AS BIGINT) END AS typed FROM b WHERE kind = 'sub'
  UNION ALL
  SELECT archive, member, line_no, 'fy' AS column_name, NULLIF(CASE WHEN list_position(header, 'fy') IS NOT NULL THEN f[list_position(header, 'fy')] END, '') AS raw_value, CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'fy') IS NOT NULL THEN f[list_position(header, 'fy')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'fy') IS NOT NULL THEN f[list_position(header, 'fy')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'fy') IS NOT NULL THEN f[list_position(header, 'fy')] END, '')) AS DECIMAL(38,10)) AS BIGINT) END AS typed FROM b WHERE kind = 'sub'
  UNION ALL
  SELECT archive, member, line_no, 'filed' AS column_name, NULLIF(CASE WHEN list_position(header, 'filed') IS NOT NULL THEN f[list_position(header, 'filed')] END, '') AS raw_value, CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'filed') IS NOT NULL THEN f[list_position(header, 'filed')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'filed') IS NOT NULL THEN f[list_position(header, 'filed')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'filed') IS NOT NULL THEN f[list_position(header, 'filed')] END, '')) AS DECIMAL(38,10)) AS BIGINT) END AS typed FROM b WHERE kind = 'sub'
  UNION ALL
  SELECT archive, member, line_no, 'prevrpt' AS column_name, NULLIF(CASE WHEN list_position(header, 'prevrpt') IS NOT NULL THEN f[list_position(header, 'prevrpt')] END, '') AS raw_value, CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'prevrpt') IS NOT NULL THEN f[list_position(header, 'prevrpt')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'prevrpt') IS NOT NULL THEN f[list_position(header, 'prevrpt')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'prevrpt') IS NOT NULL THEN f[list_position(header, 'prevrpt')] END, '')) AS DECIMAL(38,10)) AS INTEGER) END AS typed FROM b WHERE kind = 'sub'
  UNION ALL
  SELECT archive, member, line_no, 'detail' AS column_name, NULLIF(CASE WHEN list_position(header, 'detail') IS NOT NULL THEN f[list_position(header, 'detail')] END, '') AS raw_value, CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'detail') IS NOT NULL THEN f[list_position(header, 'detail')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'detail') IS NOT NULL THEN f[list_position(header, 'detail')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'detail') IS NOT NULL THEN f[list_position(header, 'detail')] END, '')) AS DECIMAL(38,10)) AS INTEGER) END AS typed FROM b WHERE kind = 'sub'
  UNION ALL
  SELECT archive, member, line_no, 'nciks' AS column_name, NULLIF(CASE WHEN list_position(header, 'nciks') IS NOT NULL THEN f[list_position(header, 'nciks')] END, '') AS raw_value, CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'nciks') IS NOT NULL THEN f[list_position(header, 'nciks')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'nciks') IS NOT NULL THEN f[list_position(header, 'nciks')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'nciks') IS NOT NULL THEN f[list_position(header, 'nciks')] END, '')) AS DECIMAL(38,10)) AS BIGINT) END AS typed FROM b WHERE kind = 'sub'
  UNION ALL
  SELECT archive, member, line_no, 'custom' AS column_name, NULLIF(CASE WHEN list_position(header, 'custom') IS NOT NULL THEN f[list_position(header, 'custom')] END, '') AS raw_value, CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'custom') IS NOT NULL THEN f[list_position(header, 'custom')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'custom') IS NOT NULL THEN f[list_position(header, 'custom')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'custom') IS NOT NULL THEN f[list_position(header, 'custom')] END, '')) AS DECIMAL(38,10)) AS INTEGER) END AS typed FROM b WHERE kind = 'tag'
  UNION ALL
  SELECT archive, member, line_no, 'abstract' AS column_name, NULLIF(CASE WHEN list_position(header, 'abstract') IS NOT NULL THEN f[list_position(header, 'abstract')] END, '') AS raw_value, CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'abstract') IS NOT NULL THEN f[list_position(header, 'abstract')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'abstract') IS NOT NULL THEN f[list_position(header, 'abstract')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'abstract') IS NOT NULL THEN f[list_position(header, 'abstract')] END, '')) AS DECIMAL(38,10)) AS INTEGER) END AS typed FROM b WHERE kind = 'tag'),
casts AS (SELECT archive, member, COUNT(*) AS n FROM cells WHERE raw_value IS NOT NULL AND typed IS NULL GROUP BY ALL),
dl AS (SELECT archive, member, COUNT(*) AS n FROM d GROUP BY ALL),
rg AS (SELECT archive, member, COUNT(*) AS n FROM b WHERE len(f) <> len(header) GROUP BY ALL)
SELECT h.archive, h.member, h.year, h.quarter,
       COALESCE(dl.n, 0) AS data_lines, COALESCE(rg.n, 0) AS ragged_lines, COALESCE(casts.n, 0) AS cast_nulls,
       list_sort(list_distinct(list_filter(h.header, lambda x: NOT list_contains(CASE h.kind WHEN 'num' THEN ['adsh', 'tag', 'version', 'ddate', 'qtrs', 'uom', 'segments', 'coreg', 'value', 'footnote'] WHEN 'pre' THEN ['adsh', 'report', 'line', 'stmt', 'inpth', 'rfile', 'tag', 'version', 'plabel', 'negating'] WHEN 'sub' THEN ['adsh', 'cik', 'name', 'sic', 'countryba', 'stprba', 'cityba', 'zipba', 'bas1', 'bas2', 'baph', 'countryma', 'stprma', 'cityma', 'zipma', 'mas1', 'mas2', 'countryinc', 'stprinc', 'ein', 'former', 'changed', 'afs', 'wksi', 'fye', 'form', 'period', 'fy', 'fp', 'filed', 'accepted', 'prevrpt', 'detail', 'instance', 'nciks', 'aciks'] WHEN 'tag' THEN ['tag', 'version', 'custom', 'abstract', 'datatype', 'iord', 'crdr', 'tlabel', 'doc'] END, x)))) AS unknown_columns
FROM h
LEFT JOIN dl USING (archive, member) LEFT JOIN rg USING (archive, member) LEFT JOIN casts USING (archive, member)
