-- Stored rows of the symbols named in watch list 1.
SELECT symbol, rowid, CAST(date AS DATE) AS date, open_price, high_price, low_price, close_price, volume
FROM bar_history
WHERE symbol IN (
  SELECT string_split(line, ',')[1]
  FROM (SELECT unnest(regexp_split_to_array(content, '\r?\n')) AS line FROM watch_lists WHERE list_id = 1)
  WHERE line <> '')
