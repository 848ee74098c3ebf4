WITH located AS ${located_requests}
SELECT split_part(referer[21:], '?', 1) AS page, path AS target,
  count(*) AS hits, count(DISTINCT ip) AS clients, max(ts) AS last_broken, last_ok
FROM located
LEFT JOIN (
  SELECT path, max(ts) AS last_ok FROM located WHERE status BETWEEN 200 AND 299 GROUP BY path
) USING (path)
WHERE status = 404 AND url IS NOT NULL AND starts_with(referer, 'https://shop.example/')
GROUP BY ALL
