-- Trailing 5 and 63 bar mean close of every stored bar.
WITH typed AS (
  SELECT symbol, rowid, CAST(date AS DATE) AS d,
         CAST(open_price AS DECIMAL(18,4)) AS o, CAST(high_price AS DECIMAL(18,4)) AS h,
         CAST(low_price AS DECIMAL(18,4)) AS l, CAST(close_price AS DECIMAL(18,4)) AS c, volume
  FROM bar_history),
indexed AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY d, o, h, l, c, volume, rowid) - 1 AS i
  FROM typed)
SELECT symbol, CAST(i AS INTEGER) AS bar_index, d AS date, CAST(c AS DOUBLE) AS close,
       CASE WHEN i >= 4 THEN avg(CAST(c AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS ma5,
       CASE WHEN i >= 62 THEN avg(CAST(c AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN 62 PRECEDING AND CURRENT ROW) END AS ma63
FROM indexed
