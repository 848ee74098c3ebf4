SELECT file_id, position, raw_name, clean_name, clash, count(text) AS filled,
  CASE
    WHEN filled = 0 THEN 'string'
    WHEN bool_and(is_whole AND try_cast(text AS INT) IS NOT NULL) THEN 'int'
    WHEN bool_and(is_whole AND try_cast(text AS BIGINT) IS NOT NULL) THEN 'bigint'
    WHEN bool_and(regexp_full_match(text, ' *[+-]?[0-9]+(\.[0-9]+)? *')) THEN 'double'
    ELSE 'string'
  END AS inferred_type
FROM ${csv_headers}
LEFT JOIN (
  SELECT file_id, position, text, regexp_full_match(text, ' *[+-]?[0-9]+ *') AS is_whole
  FROM ${csv_cells}
  WHERE NOT is_header AND text <> ''
) USING (file_id, position)
GROUP BY file_id, position, raw_name, clean_name, clash
