-- Chart series (bars, 5/20/60 bar mean close, up flag) of the symbols of watch list 1 that pass the screen.
WITH listed AS (
  SELECT DISTINCT string_split(line, ',')[1] AS symbol
  FROM (SELECT unnest(regexp_split_to_array(content, '\r?\n')) AS line FROM watch_lists WHERE list_id = 1)
  WHERE line <> ''),
typed AS (
  SELECT symbol, rowid, CAST(date AS DATE) AS d,
         CAST(open_price AS DECIMAL(18,4)) AS o, CAST(high_price AS DECIMAL(18,4)) AS h,
         CAST(low_price AS DECIMAL(18,4)) AS l, CAST(close_price AS DECIMAL(18,4)) AS c, volume
  FROM bar_history WHERE symbol IN (SELECT symbol FROM listed)),
indexed AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY d, o, h, l, c, volume, rowid) - 1 AS i
  FROM typed),
sums AS (
  SELECT *,
         CASE WHEN i >= 4 THEN sum(c) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS s5,
         CASE WHEN i >= 62 THEN sum(c) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN 62 PRECEDING AND CURRENT ROW) END AS s63
  FROM indexed),
last AS (
  SELECT symbol, max(i) AS t FROM sums GROUP BY symbol),
fit AS (
  SELECT s.symbol, count(s5) AS n,
         regr_slope(CAST(s5 AS DOUBLE) / 5, CAST(i AS DOUBLE)) AS reg,
         sum((2 * i - 4 - t) * s5) AS centred,
         min(CASE WHEN i > t - 5 THEN s5 END) AS min_s5
  FROM sums s JOIN last USING (symbol) GROUP BY s.symbol),
screen AS (
SELECT s.symbol, s.d AS last_date, CAST(s.i + 1 AS INTEGER) AS n_bars,
       CAST(s.s5 AS DOUBLE) / 5 AS ma_short, CAST(s.s63 AS DOUBLE) / 63 AS ma_long,
       CASE WHEN f.n >= 2 THEN f.reg END AS slope,
       coalesce(63 * f.min_s5 < 5 * s.s63, false) AS dipped,
       coalesce(63 * s.s5 > 5 * s.s63 AND f.n >= 2 AND f.centred > 0 AND 63 * f.min_s5 < 5 * s.s63, false) AS passes
FROM sums s JOIN last l ON s.symbol = l.symbol AND s.i = l.t JOIN fit f ON f.symbol = s.symbol),
chart_typed AS (
  SELECT symbol, rowid, CAST(date AS DATE) AS d,
         CAST(open_price AS DECIMAL(18,4)) AS o, CAST(high_price AS DECIMAL(18,4)) AS h,
         CAST(low_price AS DECIMAL(18,4)) AS l, CAST(close_price AS DECIMAL(18,4)) AS c, volume
  FROM bar_history WHERE symbol IN (SELECT symbol FROM screen WHERE passes)),
chart_indexed AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY d, o, h, l, c, volume, rowid) - 1 AS i
  FROM chart_typed)
SELECT symbol, CAST(i AS INTEGER) AS bar_index, d AS date,
       CAST(o AS DOUBLE) AS open, CAST(h AS DOUBLE) AS high, CAST(l AS DOUBLE) AS low, CAST(c AS DOUBLE) AS close, volume,
       CASE WHEN i >= 4 THEN avg(CAST(c AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS ma5,
       CASE WHEN i >= 19 THEN avg(CAST(c AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS ma20,
       CASE WHEN i >= 59 THEN avg(CAST(c AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS ma60,
       c > o AS up
FROM chart_indexed
