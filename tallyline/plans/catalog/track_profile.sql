WITH texts AS (
  FROM (SELECT track_name, artists_name FROM tracks)
  UNPIVOT INCLUDE NULLS (shown FOR column_name IN (track_name, artists_name))
),
numbers AS (
  FROM (SELECT COLUMNS(* EXCLUDE (track_id, track_name, artists_name))::BIGINT FROM tracks)
  UNPIVOT INCLUDE NULLS (number FOR column_name IN (
    released_year, streams, in_playlists, bpm,
    danceability_percent, energy_percent, valence_percent, acousticness_percent))
),
counts AS (
  SELECT column_name, shown, number, count(*) AS n
  FROM (FROM texts UNION ALL BY NAME SELECT *, number::VARCHAR AS shown FROM numbers)
  GROUP BY ALL
),
variety AS (
  SELECT column_name, coalesce(sum(n) FILTER (shown IS NULL), 0)::BIGINT AS missing,
    coalesce(sum(n) FILTER (shown IS NOT NULL), 0)::BIGINT AS filled, count(shown) AS distinct_values,
    first(shown ORDER BY n DESC, number, shown) FILTER (shown IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (shown IS NOT NULL), 0) AS top_count
  FROM (SELECT unnest(['track_name', 'artists_name', 'released_year', 'streams', 'in_playlists', 'bpm',
    'danceability_percent', 'energy_percent', 'valence_percent', 'acousticness_percent']) AS column_name)
  LEFT JOIN counts USING (column_name)
  GROUP BY column_name
),
sorted AS (
  SELECT column_name, list(number ORDER BY number) AS xs, count(*) AS n,
    avg(number)::DOUBLE AS mean, stddev_samp(number) AS stddev
  FROM numbers WHERE number IS NOT NULL GROUP BY column_name
),
spread AS (
  SELECT column_name, xs[1] AS min_value, xs[(n + 3) // 4] AS q1, xs[(n + 1) // 2] AS median,
    xs[(3 * n + 3) // 4] AS q3, xs[n] AS max_value, mean, stddev
  FROM sorted
),
outlying AS (
  SELECT column_name,
    count(*) FILTER (2 * greatest(q1::HUGEINT - number, number::HUGEINT - q3) > 3 * (q3::HUGEINT - q1)) AS outliers
  FROM spread JOIN numbers USING (column_name)
  GROUP BY column_name
)
FROM variety LEFT JOIN spread USING (column_name) LEFT JOIN outlying USING (column_name)
