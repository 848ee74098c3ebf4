WITH cells AS ${csv_values},
lines AS (SELECT * FROM ${track_csv_load} JOIN track_csv USING (line_id)),
widths AS (SELECT file_id, count(*) AS width FROM ${csv_headers} GROUP BY file_id)
SELECT line_id, 'field_count' AS fault, file_id
FROM cells JOIN widths USING (file_id)
GROUP BY line_id, file_id, width
HAVING count(*) <> width
UNION
SELECT line_id, 'missing_name', file_id
FROM lines
WHERE coalesce(trim(track_name, ' '), '') = '' OR coalesce(trim(artists_name, ' '), '') = ''
UNION
SELECT line_id, 'not_a_number', file_id
FROM cells
WHERE text IS NOT NULL AND number IS NULL AND clean_name IN (
  'released_year', 'streams', 'in_playlists', 'bpm',
  'danceability_percent', 'energy_percent', 'valence_percent', 'acousticness_percent'
)
UNION
SELECT line_id, 'out_of_range', file_id
FROM lines
WHERE least(danceability_percent, energy_percent, valence_percent, acousticness_percent) < 0
  OR greatest(danceability_percent, energy_percent, valence_percent, acousticness_percent) > 100
  OR streams < 0 OR in_playlists < 0 OR bpm < 1
UNION
SELECT line_id, 'repeated', file_id
FROM lines
QUALIFY line_id > min(line_id) OVER (PARTITION BY file_id, value)
