-- Stored bars typed and numbered per symbol in series order.
WITH typed AS (
  SELECT symbol, rowid, CAST(date AS DATE) AS d,
         CAST(open_price AS DECIMAL(18,4)) AS o, CAST(high_price AS DECIMAL(18,4)) AS h,
         CAST(low_price AS DECIMAL(18,4)) AS l, CAST(close_price AS DECIMAL(18,4)) AS c, volume
  FROM bar_history)
SELECT symbol,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY d, o, h, l, c, volume, rowid) - 1 AS INTEGER) AS bar_index,
       d AS date, o AS open, h AS high, l AS low, c AS close, volume
FROM typed
