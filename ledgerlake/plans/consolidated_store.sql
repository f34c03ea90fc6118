-- Numbers of typed tables, archive lines and JSON records, one row per input row.
WITH files AS (
  SELECT path, TRY_CAST(regexp_replace(body, ': NaN', ': null', 'g') AS JSON) AS doc FROM json_files
), objects AS (
  SELECT path, unnest(CAST(doc AS JSON[])) AS r FROM files
  WHERE contains(path, '/json/') AND regexp_matches(path, '/num_[^_/]*$') AND json_type(doc) = 'ARRAY'
  UNION ALL
  SELECT path, unnest(CAST(doc -> '$.num' AS JSON[])) FROM files
  WHERE contains(path, '/bundles/') AND json_type(doc) = 'OBJECT' AND json_type(doc -> '$.num') = 'ARRAY'
), numbers AS (
  SELECT 'json' AS origin, r ->> '$.adsh' AS adsh, r ->> '$.tag' AS tag, r ->> '$.version' AS version,
         CAST(CAST(r ->> '$.ddate' AS DOUBLE) AS BIGINT) AS ddate, CAST(CAST(r ->> '$.qtrs' AS DOUBLE) AS BIGINT) AS qtrs, r ->> '$.uom' AS uom,
         r ->> '$.segments' AS segments, r ->> '$.coreg' AS coreg, TRY_CAST(r ->> '$.value' AS DECIMAL(38,10)) AS value,
         r ->> '$.footnote' AS footnote, regexp_extract(path, '/([0-9]{4}q[1-4])/', 1) AS source_file
  FROM objects WHERE json_type(r) = 'OBJECT'
)
SELECT 'table' AS origin, adsh, tag, version, ddate, qtrs, uom, segments, coreg, value, footnote, source_file FROM fs_num
UNION ALL
SELECT 'archive', adsh, tag, version, ddate, qtrs, uom, segments, coreg, value, footnote, source_file FROM (
WITH k AS (
  SELECT archive, member, line_no, regexp_replace(line, '\r$', '') AS text,
         regexp_extract(member, '^(num|pre|sub|tag)\.txt$', 1) AS kind,
         CAST(NULLIF(regexp_extract(archive, '([0-9]{4})_Q([1-4])\.zip$', 1), '') AS INTEGER) AS year,
         CAST(NULLIF(regexp_extract(archive, '([0-9]{4})_Q([1-4])\.zip$', 2), '') AS INTEGER) AS quarter
  FROM tsv_lines WHERE member IN ('num.txt', 'pre.txt', 'sub.txt', 'tag.txt')),
d AS (SELECT *, string_split(text, chr(9)) AS f FROM k WHERE line_no > 0 AND text <> ''),
h AS (SELECT archive, member, kind, year, quarter, string_split(text, chr(9)) AS header FROM k WHERE line_no = 0),
b AS (SELECT d.archive, d.line_no, d.f, h.header FROM d JOIN h USING (archive, member) WHERE d.kind = 'num')
SELECT archive, line_no,
       NULLIF(CASE WHEN list_position(header, 'adsh') IS NOT NULL THEN f[list_position(header, 'adsh')] END, '') AS adsh,
       NULLIF(CASE WHEN list_position(header, 'tag') IS NOT NULL THEN f[list_position(header, 'tag')] END, '') AS tag,
       NULLIF(CASE WHEN list_position(header, 'version') IS NOT NULL THEN f[list_position(header, 'version')] END, '') AS version,
       CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'ddate') IS NOT NULL THEN f[list_position(header, 'ddate')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'ddate') IS NOT NULL THEN f[list_position(header, 'ddate')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'ddate') IS NOT NULL THEN f[list_position(header, 'ddate')] END, '')) AS DECIMAL(38,10)) AS BIGINT) END AS ddate,
       CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'qtrs') IS NOT NULL THEN f[list_position(header, 'qtrs')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'qtrs') IS NOT NULL THEN f[list_position(header, 'qtrs')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'qtrs') IS NOT NULL THEN f[list_position(header, 'qtrs')] END, '')) AS DECIMAL(38,10)) AS BIGINT) END AS qtrs,
       NULLIF(CASE WHEN list_position(header, 'uom') IS NOT NULL THEN f[list_position(header, 'uom')] END, '') AS uom,
       NULLIF(CASE WHEN list_position(header, 'segments') IS NOT NULL THEN f[list_position(header, 'segments')] END, '') AS segments,
       NULLIF(CASE WHEN list_position(header, 'coreg') IS NOT NULL THEN f[list_position(header, 'coreg')] END, '') AS coreg,
       TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'value') IS NOT NULL THEN f[list_position(header, 'value')] END, '')) AS DECIMAL(38,10)) AS value,
       NULLIF(CASE WHEN list_position(header, 'footnote') IS NOT NULL THEN f[list_position(header, 'footnote')] END, '') AS footnote,
       CASE WHEN regexp_matches(archive, '([0-9]{4})_Q([1-4])\.zip$') THEN
         regexp_extract(archive, '([0-9]{4})_Q([1-4])\.zip$', 1) || 'q' ||
         regexp_extract(archive, '([0-9]{4})_Q([1-4])\.zip$', 2) END AS source_file
FROM b
)
UNION ALL
SELECT * FROM numbers
