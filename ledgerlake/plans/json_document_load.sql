-- One row per bundle file that parses as a JSON object, with its array lengths.
WITH t AS (SELECT path, body, regexp_replace(regexp_replace(body, '("[^"\\]*(?:\\.[^"\\]*)*")|NaN', '\1null', 'g'),
                        '("[^"\\]*(?:\\.[^"\\]*)*")null', '\1', 'g') AS txt FROM json_files),
a AS (SELECT path, CAST(txt AS JSON) AS j FROM t
      WHERE path LIKE '%/bundles/%' AND json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'OBJECT')
SELECT path, CASE WHEN json_type(j, '$.num') = 'ARRAY' THEN CAST(json_array_length(j, '$.num') AS INTEGER) END AS n_num, CASE WHEN json_type(j, '$.pre') = 'ARRAY' THEN CAST(json_array_length(j, '$.pre') AS INTEGER) END AS n_pre, CASE WHEN json_type(j, '$.sub') = 'ARRAY' THEN CAST(json_array_length(j, '$.sub') AS INTEGER) END AS n_sub, CASE WHEN json_type(j, '$.tag') = 'ARRAY' THEN CAST(json_array_length(j, '$.tag') AS INTEGER) END AS n_tag, CAST(j AS VARCHAR) AS doc FROM a
