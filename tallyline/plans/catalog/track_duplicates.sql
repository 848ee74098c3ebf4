WITH listings AS (
  SELECT track_id, streams,
    regexp_replace(trim(lower(track_name), ' '), ' +', ' ', 'g') AS title,
    list_sort(list_distinct([
      regexp_replace(trim(name, ' '), ' +', ' ', 'g')
      FOR name IN string_split(lower(artists_name), ',') IF trim(name, ' ') <> ''
    ])) AS artists
  FROM tracks
)
SELECT track_id,
  first_value(track_id) OVER (same ORDER BY streams DESC NULLS LAST, track_id) AS keep_track_id,
  count(*) OVER same AS listings,
  (sum(streams) OVER same)::BIGINT AS group_streams
FROM listings
WHERE title <> '' AND len(artists) > 0
WINDOW same AS (PARTITION BY title, artists)
QUALIFY count(*) OVER same > 1
