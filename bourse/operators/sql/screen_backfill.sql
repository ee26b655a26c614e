-- The trend screen at every bar, using that bar and the ones before it.
-- The slope sign uses exact decimal sums: sum((2x - x0 - xT) * sum5) > 0.
WITH typed AS (
  SELECT symbol, rowid, CAST(date AS DATE) AS d,
         CAST(open_price AS DECIMAL(18,4)) AS o, CAST(high_price AS DECIMAL(18,4)) AS h,
         CAST(low_price AS DECIMAL(18,4)) AS l, CAST(close_price AS DECIMAL(18,4)) AS c, volume
  FROM bar_history),
indexed AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY d, o, h, l, c, volume, rowid) - 1 AS i
  FROM typed),
sums AS (
  SELECT *,
         CASE WHEN i >= 4 THEN sum(c) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS s5,
         CASE WHEN i >= 62 THEN sum(c) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN 62 PRECEDING AND CURRENT ROW) END AS s63
  FROM indexed),
running AS (
  SELECT *,
         count(s5) OVER run AS n,
         sum(CAST(i AS DECIMAL(38,4)) * s5) OVER run AS sum_is,
         sum(s5) OVER run AS sum_s,
         regr_slope(CAST(s5 AS DOUBLE) / 5, CAST(i AS DOUBLE)) OVER run AS reg,
         min(s5) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS min_s5
  FROM sums
  WINDOW run AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT symbol, CAST(i AS INTEGER) AS bar_index, d AS date,
       CASE WHEN n >= 2 THEN reg END AS slope,
       coalesce(63 * s5 > 5 * s63
                AND n >= 2 AND 2 * sum_is - (4 + i) * sum_s > 0
                AND 63 * min_s5 < 5 * s63, false) AS passes
FROM running
