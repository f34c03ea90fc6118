-- sub.txt data lines typed into the sub schema by header name.
WITH k AS (
  SELECT archive, member, line_no, regexp_replace(line, '\r$', '') AS text,
         regexp_extract(member, '^(num|pre|sub|tag)\.txt$', 1) AS kind,
         CAST(NULLIF(regexp_extract(archive, '([0-9]{4})_Q([1-4])\.zip$', 1), '') AS INTEGER) AS year,
         CAST(NULLIF(regexp_extract(archive, '([0-9]{4})_Q([1-4])\.zip$', 2), '') AS INTEGER) AS quarter
  FROM tsv_lines WHERE member IN ('num.txt', 'pre.txt', 'sub.txt', 'tag.txt')),
d AS (SELECT *, string_split(text, chr(9)) AS f FROM k WHERE line_no > 0 AND text <> ''),
h AS (SELECT archive, member, kind, year, quarter, string_split(text, chr(9)) AS header FROM k WHERE line_no = 0),
b AS (SELECT d.archive, d.line_no, d.f, h.header FROM d JOIN h USING (archive, member) WHERE d.kind = 'sub')
SELECT archive, line_no,
       NULLIF(CASE WHEN list_position(header, 'adsh') IS NOT NULL THEN f[list_position(header, 'adsh')] END, '') AS adsh,
       CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'cik') IS NOT NULL THEN f[list_position(header, 'cik')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'cik') IS NOT NULL THEN f[list_position(header, 'cik')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'cik') IS NOT NULL THEN f[list_position(header, 'cik')] END, '')) AS DECIMAL(38,10)) AS BIGINT) END AS cik,
       NULLIF(CASE WHEN list_position(header, 'name') IS NOT NULL THEN f[list_position(header, 'name')] END, '') AS name,
       CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'sic') IS NOT NULL THEN f[list_position(header, 'sic')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'sic') IS NOT NULL THEN f[list_position(header, 'sic')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'sic') IS NOT NULL THEN f[list_position(header, 'sic')] END, '')) AS DECIMAL(38,10)) AS BIGINT) END AS sic,
       NULLIF(CASE WHEN list_position(header, 'countryba') IS NOT NULL THEN f[list_position(header, 'countryba')] END, '') AS countryba,
       NULLIF(CASE WHEN list_position(header, 'stprba') IS NOT NULL THEN f[list_position(header, 'stprba')] END, '') AS stprba,
       NULLIF(CASE WHEN list_position(header, 'cityba') IS NOT NULL THEN f[list_position(header, 'cityba')] END, '') AS cityba,
       NULLIF(CASE WHEN list_position(header, 'zipba') IS NOT NULL THEN f[list_position(header, 'zipba')] END, '') AS zipba,
       NULLIF(CASE WHEN list_position(header, 'bas1') IS NOT NULL THEN f[list_position(header, 'bas1')] END, '') AS bas1,
       NULLIF(CASE WHEN list_position(header, 'bas2') IS NOT NULL THEN f[list_position(header, 'bas2')] END, '') AS bas2,
       NULLIF(CASE WHEN list_position(header, 'baph') IS NOT NULL THEN f[list_position(header, 'baph')] END, '') AS baph,
       NULLIF(CASE WHEN list_position(header, 'countryma') IS NOT NULL THEN f[list_position(header, 'countryma')] END, '') AS countryma,
       NULLIF(CASE WHEN list_position(header, 'stprma') IS NOT NULL THEN f[list_position(header, 'stprma')] END, '') AS stprma,
       NULLIF(CASE WHEN list_position(header, 'cityma') IS NOT NULL THEN f[list_position(header, 'cityma')] END, '') AS cityma,
       NULLIF(CASE WHEN list_position(header, 'zipma') IS NOT NULL THEN f[list_position(header, 'zipma')] END, '') AS zipma,
       NULLIF(CASE WHEN list_position(header, 'mas1') IS NOT NULL THEN f[list_position(header, 'mas1')] END, '') AS mas1,
       NULLIF(CASE WHEN list_position(header, 'mas2') IS NOT NULL THEN f[list_position(header, 'mas2')] END, '') AS mas2,
       NULLIF(CASE WHEN list_position(header, 'countryinc') IS NOT NULL THEN f[list_position(header, 'countryinc')] END, '') AS countryinc,
       NULLIF(CASE WHEN list_position(header, 'stprinc') IS NOT NULL THEN f[list_position(header, 'stprinc')] END, '') AS stprinc,
       CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'ein') IS NOT NULL THEN f[list_position(header, 'ein')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'ein') IS NOT NULL THEN f[list_position(header, 'ein')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'ein') IS NOT NULL THEN f[list_position(header, 'ein')] END, '')) AS DECIMAL(38,10)) AS BIGINT) END AS ein,
       NULLIF(CASE WHEN list_position(header, 'former') IS NOT NULL THEN f[list_position(header, 'former')] END, '') AS former,
       CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'changed') IS NOT NULL THEN f[list_position(header, 'changed')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'changed') IS NOT NULL THEN f[list_position(header, 'changed')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'changed') IS NOT NULL THEN f[list_position(header, 'changed')] END, '')) AS DECIMAL(38,10)) AS BIGINT) END AS changed,
       NULLIF(CASE WHEN list_position(header, 'afs') IS NOT NULL THEN f[list_position(header, 'afs')] END, '') AS afs,
       CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'wksi') IS NOT NULL THEN f[list_position(header, 'wksi')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'wksi') IS NOT NULL THEN f[list_position(header, 'wksi')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'wksi') IS NOT NULL THEN f[list_position(header, 'wksi')] END, '')) AS DECIMAL(38,10)) AS INTEGER) END AS wksi,
       CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'fye') IS NOT NULL THEN f[list_position(header, 'fye')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'fye') IS NOT NULL THEN f[list_position(header, 'fye')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'fye') IS NOT NULL THEN f[list_position(header, 'fye')] END, '')) AS DECIMAL(38,10)) AS BIGINT) END AS fye,
       NULLIF(CASE WHEN list_position(header, 'form') IS NOT NULL THEN f[list_position(header, 'form')] END, '') AS form,
       CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'period') IS NOT NULL THEN f[list_position(header, 'period')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'period') IS NOT NULL THEN f[list_position(header, 'period')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'period') IS NOT NULL THEN f[list_position(header, 'period')] END, '')) AS DECIMAL(38,10)) AS BIGINT) END AS period,
       CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'fy') IS NOT NULL THEN f[list_position(header, 'fy')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'fy') IS NOT NULL THEN f[list_position(header, 'fy')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'fy') IS NOT NULL THEN f[list_position(header, 'fy')] END, '')) AS DECIMAL(38,10)) AS BIGINT) END AS fy,
       NULLIF(CASE WHEN list_position(header, 'fp') IS NOT NULL THEN f[list_position(header, 'fp')] END, '') AS fp,
       CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'filed') IS NOT NULL THEN f[list_position(header, 'filed')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'filed') IS NOT NULL THEN f[list_position(header, 'filed')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'filed') IS NOT NULL THEN f[list_position(header, 'filed')] END, '')) AS DECIMAL(38,10)) AS BIGINT) END AS filed,
       NULLIF(CASE WHEN list_position(header, 'accepted') IS NOT NULL THEN f[list_position(header, 'accepted')] END, '') AS accepted,
       CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'prevrpt') IS NOT NULL THEN f[list_position(header, 'prevrpt')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'prevrpt') IS NOT NULL THEN f[list_position(header, 'prevrpt')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'prevrpt') IS NOT NULL THEN f[list_position(header, 'prevrpt')] END, '')) AS DECIMAL(38,10)) AS INTEGER) END AS prevrpt,
       CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'detail') IS NOT NULL THEN f[list_position(header, 'detail')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'detail') IS NOT NULL THEN f[list_position(header, 'detail')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'detail') IS NOT NULL THEN f[list_position(header, 'detail')] END, '')) AS DECIMAL(38,10)) AS INTEGER) END AS detail,
       NULLIF(CASE WHEN list_position(header, 'instance') IS NOT NULL THEN f[list_position(header, 'instance')] END, '') AS instance,
       CASE WHEN TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'nciks') IS NOT NULL THEN f[list_position(header, 'nciks')] END, '')) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'nciks') IS NOT NULL THEN f[list_position(header, 'nciks')] END, '')) AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(trim(NULLIF(CASE WHEN list_position(header, 'nciks') IS NOT NULL THEN f[list_position(header, 'nciks')] END, '')) AS DECIMAL(38,10)) AS BIGINT) END AS nciks,
       NULLIF(CASE WHEN list_position(header, 'aciks') IS NOT NULL THEN f[list_position(header, 'aciks')] END, '') AS aciks,
       CASE WHEN regexp_matches(archive, '([0-9]{4})_Q([1-4])\.zip$') THEN
         regexp_extract(archive, '([0-9]{4})_Q([1-4])\.zip$', 1) || 'q' ||
         regexp_extract(archive, '([0-9]{4})_Q([1-4])\.zip$', 2) END AS source_file
FROM b
