SELECT file_id, position, text AS raw_name,
  lower(replace(replace(translate(text, '()', ''), ' ', '_'), '%', 'percent')) AS clean_name,
  count(*) OVER (PARTITION BY file_id, clean_name) > 1 AS clash
FROM ${csv_cells}
WHERE is_header
