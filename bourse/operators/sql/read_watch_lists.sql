-- Non-empty lines of each watch list, split into code and name.
WITH lines AS (
  SELECT list_id, unnest(regexp_split_to_array(content, '\r?\n')) AS line,
         generate_subscripts(regexp_split_to_array(content, '\r?\n'), 1) - 1 AS line_no
  FROM watch_lists)
SELECT list_id, CAST(line_no AS INTEGER) AS line_no,
       string_split(line, ',')[1] AS symbol,
       CASE WHEN len(string_split(line, ',')) >= 2 THEN string_split(line, ',')[2] END AS name
FROM lines WHERE line <> ''
