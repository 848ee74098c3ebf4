SELECT url, count(*) AS hits
FROM ${log_parse_lenient}
GROUP BY url
ORDER BY hits DESC, url NULLS FIRST
LIMIT 10
