-- Exact summary of the number table's numeric columns (linear-interpolated quartiles).
WITH v AS (
  SELECT 'ddate' AS column_name, 0 AS ord, CAST(ddate AS DOUBLE) AS v FROM fs_num
  UNION ALL SELECT 'qtrs', 1, CAST(qtrs AS DOUBLE) FROM fs_num
  UNION ALL SELECT 'value', 2, CAST(value AS DOUBLE) FROM fs_num)
SELECT column_name, COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       MAX(v) AS max
FROM v GROUP BY column_name, ord ORDER BY ord
