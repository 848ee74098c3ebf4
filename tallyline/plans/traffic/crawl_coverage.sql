WITH fetches AS (
  SELECT DISTINCT request_id, split_part(url, '?', 1) AS page, ts,
    coalesce(regexp_matches(user_agent, '[bB][oO][tT]|[sS][pP][iI][dD][eE][rR]|[cC][rR][aA][wW][lL]'), false) AS is_crawl
  FROM requests
  WHERE ts IS NOT NULL AND method = 'GET' AND status = 200 AND starts_with(url, '/')
    AND NOT regexp_matches(url, '^/(assets|media|api)/')
),
spaced AS (
  SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY page, is_crawl ORDER BY ts)) AS gap FROM fetches
)
SELECT page, count(*) FILTER (is_crawl) AS crawls, count(*) FILTER (NOT is_crawl) AS views,
  CASE WHEN crawls = 0 THEN 'missed' WHEN views = 0 THEN 'crawler_only' ELSE 'both' END AS coverage,
  max(ts) FILTER (is_crawl) AS last_crawled,
  (epoch_us(min(ts) FILTER (is_crawl)) - epoch_us(min(ts) FILTER (NOT is_crawl)))::DOUBLE / 1000000 AS discovery_seconds,
  (max(gap) FILTER (is_crawl))::DOUBLE / 1000000 AS longest_gap_seconds
FROM spaced
GROUP BY page
