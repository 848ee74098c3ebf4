WITH origins AS (
  SELECT ip, path,
    nullif(regexp_replace(lower(regexp_extract(referer, '^[A-Za-z]+://([^/?#:]*)', 1)), '^www\.', ''), '')
      AS host,
    CASE
      WHEN coalesce(referer, '') IN ('', '-') THEN 'direct'
      WHEN host IS NULL THEN 'invalid'
      WHEN host = 'shop.example' THEN 'internal'
      ELSE 'external'
    END AS source
  FROM ${located_requests}
)
SELECT source, host, count(*) AS requests, count(DISTINCT ip) AS clients,
  first(path ORDER BY hits DESC, path) FILTER (path IS NOT NULL) AS top_path
FROM (SELECT *, count(*) OVER (PARTITION BY source, host, path) AS hits FROM origins)
GROUP BY source, host
