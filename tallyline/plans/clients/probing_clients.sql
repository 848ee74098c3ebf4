WITH known AS (
  SELECT path FROM ${located_requests}
  GROUP BY path
  HAVING bool_or(status BETWEEN 200 AND 399)
    OR count(DISTINCT ip) FILTER (starts_with(referer, 'https://shop.example/')) >= 3
),
guesses AS (
  SELECT *, count(DISTINCT ip) OVER (PARTITION BY path) AS guessers
  FROM ${client_requests} ANTI JOIN known USING (path)
  WHERE status IN (403, 404) AND path IS NOT NULL
)
SELECT ip, count(DISTINCT path) AS guessed_paths,
  count(DISTINCT path) FILTER (guessers > 1) AS shared_paths,
  min(ts) AS first_at, max(ts) AS last_at
FROM guesses
GROUP BY ip
HAVING guessed_paths >= 3
