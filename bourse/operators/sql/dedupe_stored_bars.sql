-- First stored bar (by date, volume, rowid) of each symbol and four prices.
WITH typed AS (
  SELECT symbol, rowid, CAST(date AS DATE) AS d,
         CAST(open_price AS DECIMAL(18,4)) AS o, CAST(high_price AS DECIMAL(18,4)) AS h,
         CAST(low_price AS DECIMAL(18,4)) AS l, CAST(close_price AS DECIMAL(18,4)) AS c, volume
  FROM bar_history),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, o, h, l, c ORDER BY d, volume, rowid) AS rn
  FROM typed)
SELECT symbol, o AS open, h AS high, l AS low, c AS close, d AS date, volume, rowid
FROM ranked WHERE rn = 1
