-- Returns 5, 20 and 60 bars after the screen's entry signals and after all bars, by year.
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
  WINDOW run AS (PARTITION BY symbol ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
state AS (
  SELECT symbol, i, d, nullif(CAST(c AS DOUBLE), 0) AS c,
         coalesce(63 * s5 > 5 * s63 AND n >= 2 AND 2 * sum_is - (4 + i) * sum_s > 0 AND 63 * min_s5 < 5 * s63, false) AS passes
  FROM running),
returns AS (
  SELECT h.horizon, year(a.d) AS year, b.c / a.c - 1 AS gain,
         a.passes AND NOT coalesce(before.passes, true) AS entry
  FROM (VALUES (5), (20), (60)) AS h(horizon)
  CROSS JOIN state a
  JOIN state b ON b.symbol = a.symbol AND b.i = a.i + h.horizon
  LEFT JOIN state before ON before.symbol = a.symbol AND before.i = a.i - 1
  WHERE a.c IS NOT NULL AND b.c IS NOT NULL)
SELECT CAST(horizon AS INTEGER) AS horizon, CAST(year AS INTEGER) AS year,
       count(*) FILTER (entry) AS entries,
       avg(gain) FILTER (entry) AS mean_return,
       avg(CAST(gain > 0 AS INTEGER)) FILTER (entry) AS win_rate,
       avg(gain) AS all_bars_return
FROM returns
GROUP BY ALL
