SELECT
  CASE
    WHEN coalesce(user_agent, '') IN ('', '-') THEN 'none'
    WHEN regexp_matches(folded, 'bot|spider|crawl') THEN 'crawler'
    WHEN contains(folded, 'tablet') THEN 'tablet'
    WHEN contains(folded, 'mobile') THEN 'mobile'
    WHEN contains(folded, 'desktop') THEN 'desktop'
    ELSE 'other'
  END AS kind,
  if(coalesce(user_agent, '') IN ('', '-'), NULL, regexp_extract(user_agent, '^[^/ ]*')) AS product,
  count(*) AS requests, count(DISTINCT ip) AS clients, sum(bytes)::BIGINT AS total_bytes,
  count(*) / (SELECT count(*) FROM requests) AS share
FROM (
  SELECT *, translate(user_agent, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
  FROM requests
)
GROUP BY kind, product
