-- The fields of the data lines of all accepted files, with their column and their number.
SELECT line_id, file_id, clean_name, nullif(text, '') AS text,
  CASE
    WHEN NOT regexp_full_match(text, ' *[+-]?[0-9]+ *') THEN NULL
    WHEN clean_name = 'streams' THEN try_cast(text AS BIGINT)
    ELSE try_cast(text AS INT)
  END AS number
FROM ${csv_cells}
LEFT JOIN ${csv_headers} USING (file_id, position)
WHERE NOT is_header AND file_id NOT IN (SELECT file_id FROM ${csv_headers} WHERE clash)
