SELECT ip, count(*) AS requests, count(DISTINCT ts::DATE)::INT AS active_days,
  count(DISTINCT path) AS paths,
  count(DISTINCT path) FILTER (status = 404) AS missing_paths,
  count(DISTINCT user_agent) AS agents,
  count(*) FILTER (regexp_matches(url, '^/(assets|media)/')) / count(*) AS asset_share,
  count(*) FILTER (coalesce(referer, '') IN ('', '-')) / count(*) AS no_referer_share,
  count(*) FILTER (status BETWEEN 400 AND 599) / count(*) AS error_share,
  median(gap) AS median_gap_seconds
FROM (
  SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY ip ORDER BY ts))) / 1e6 AS gap
  FROM ${client_requests}
)
GROUP BY ip
