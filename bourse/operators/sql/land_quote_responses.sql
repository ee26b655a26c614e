-- Records of successful quote-API responses, dated by their Last-Modified header.
WITH good AS (
  SELECT response_id, body, CAST(try_strptime(substr(last_modified, 6, 11), '%d %b %Y') AS DATE) AS d
  FROM snapshot_responses
  WHERE status = 200
    AND regexp_full_match(last_modified, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun), [0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [A-Z]{2,4}')
    AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END),
elements AS (
  SELECT response_id, d, unnest(json_extract(body, '$[*]')) AS el, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos
  FROM good WHERE d IS NOT NULL)
SELECT d AS trade_date, response_id, CAST(pos AS INTEGER) AS pos,
       json_extract_string(el, '$.Code') AS code,
       json_extract_string(el, '$.OpeningPrice') AS opening_price, json_extract_string(el, '$.HighestPrice') AS highest_price,
       json_extract_string(el, '$.LowestPrice') AS lowest_price, json_extract_string(el, '$.ClosingPrice') AS closing_price,
       json_extract_string(el, '$.TradeVolume') AS trade_volume
FROM elements WHERE json_type(el) = 'OBJECT'
