-- JSON files whose body does not parse (a bare NaN counts as a valid value).
WITH t AS (SELECT path, body, regexp_replace(regexp_replace(body, '("[^"\\]*(?:\\.[^"\\]*)*")|NaN', '\1null', 'g'),
                        '("[^"\\]*(?:\\.[^"\\]*)*")null', '\1', 'g') AS txt FROM json_files)
SELECT path, CAST(length(body) AS INTEGER) AS body_chars FROM t WHERE NOT json_valid(txt)
