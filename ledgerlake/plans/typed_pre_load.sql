-- pre.txt data lines typed into the pre schema by header name.
WITH k AS (
  SELECT archive, member, line_no, regexp_replace(line, '\r$', '') AS text,
         regexp_extract(member, '^(num|pre|sub|tag)\.txt$', 1) AS kind,
         CAST(NULLIF(regexp_extract(archive, '([0-9]{4})_Q([1-4])\.zip$', 1), '') AS INTEGER) AS year,
         CAST(NULLIF(regexp_extract(archive, '([0-9]{4})_Q([1-4])\.zip$', 2), '') AS INTEGER) AS quarter
  FROM tsv_lines WHERE member IN ('num.txt', 'pre.txt', 'sub.txt', 'tag.txt')),
d AS (SELECT *, string_split(text, chr(9)) AS f FROM k WHERE line_no > 0 AND text <> ''),
h AS (SELECT archive, member, kind, year, quarter, string_split(text, chr(9)) AS header FROM k WHERE line_no = 0),
b AS (SELECT d.archive, d.line_no, d.f, h.header FROM d JOIN h USING (archive, member) WHERE d.kind = 'pre')
SELECT archive, line_no,
       NULLIF(CASE WHEN list_position(header, 'adsh') IS NOT NULL THEN f[list_position(header, 'adsh')] END, '') AS adsh,
       CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'report') IS NOT NULL THEN f[list_position(header, 'report')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'report') IS NOT NULL THEN f[list_position(header, 'report')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'report') IS NOT NULL THEN f[list_position(header, 'report')] END, '')) AS DECIMAL(38,10)) AS BIGINT) END AS report,
       CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'line') IS NOT NULL THEN f[list_position(header, 'line')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'line') IS NOT NULL THEN f[list_position(header, 'line')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'line') IS NOT NULL THEN f[list_position(header, 'line')] END, '')) AS DECIMAL(38,10)) AS BIGINT) END AS line,
       NULLIF(CASE WHEN list_position(header, 'stmt') IS NOT NULL THEN f[list_position(header, 'stmt')] END, '') AS stmt,
       CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'inpth') IS NOT NULL THEN f[list_position(header, 'inpth')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'inpth') IS NOT NULL THEN f[list_position(header, 'inpth')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'inpth') IS NOT NULL THEN f[list_position(header, 'inpth')] END, '')) AS DECIMAL(38,10)) AS INTEGER) END AS inpth,
       NULLIF(CASE WHEN list_position(header, 'rfile') IS NOT NULL THEN f[list_position(header, 'rfile')] END, '') AS rfile,
       NULLIF(CASE WHEN list_position(header, 'tag') IS NOT NULL THEN f[list_position(header, 'tag')] END, '') AS tag,
       NULLIF(CASE WHEN list_position(header, 'version') IS NOT NULL THEN f[list_position(header, 'version')] END, '') AS version,
       NULLIF(CASE WHEN list_position(header, 'plabel') IS NOT NULL THEN f[list_position(header, 'plabel')] END, '') AS plabel,
       CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'negating') IS NOT NULL THEN f[list_position(header, 'negating')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'negating') IS NOT NULL THEN f[list_position(header, 'negating')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'negating') IS NOT NULL THEN f[list_position(header, 'negating')] END, '')) AS DECIMAL(38,10)) AS INTEGER) END AS negating,
       CASE WHEN regexp_matches(archive, '([0-9]{4})_Q([1-4])\.zip$') THEN
         regexp_extract(archive, '([0-9]{4})_Q([1-4])\.zip$', 1) || 'q' ||
         regexp_extract(archive, '([0-9]{4})_Q([1-4])\.zip$', 2) END AS source_file
FROM b
