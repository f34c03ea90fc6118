-- The three identical section views of the loaded records, unioned and tagged.
WITH t AS (SELECT path, body, regexp_replace(regexp_replace(body, '("[^"\\]*(?:\\.[^"\\]*)*")|NaN', '\1null', 'g'),
                        '("[^"\\]*(?:\\.[^"\\]*)*")null', '\1', 'g') AS txt FROM json_files),
a AS (SELECT path, CAST(txt AS JSON) AS j FROM t
      WHERE path LIKE '%/json/%' AND json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'ARRAY'),
e AS (SELECT path, j, unnest(range(CAST(json_array_length(j) AS BIGINT))) AS i FROM a),
r AS (
  SELECT path, CAST(i AS INTEGER) AS element_index,
         regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(.*)_[^_]*$', 1) AS kind,
         CAST(json_extract(j, CAST(i AS BIGINT)) AS VARCHAR) AS record
  FROM e)
SELECT 'Balance Sheet' AS section_type, path, element_index, record FROM r
UNION ALL SELECT 'Cash Flow', path, element_index, record FROM r
UNION ALL SELECT 'Income Statement', path, element_index, record FROM r
