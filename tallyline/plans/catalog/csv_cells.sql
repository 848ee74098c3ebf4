-- Every field of every header and non-blank data line, without its quoting.
SELECT line_id, file_id, is_header, position::INT AS position,
  if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) AS text
FROM (
  SELECT line_id, file_id, is_header,
    unnest(fields) AS field, generate_subscripts(fields, 1) AS position
  FROM (
    SELECT *, line_id = min(line_id) OVER (PARTITION BY file_id) AS is_header,
      regexp_extract_all(value || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
    FROM track_csv
  )
  WHERE is_header OR trim(value, ' ') <> ''
)
