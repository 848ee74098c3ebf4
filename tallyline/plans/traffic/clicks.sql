SELECT split_part(referer[21:], '?', 1) AS src, path AS dst, count(*) AS weight
FROM ${located_requests}
WHERE method = 'GET' AND status = 200 AND starts_with(referer, 'https://shop.example/')
  AND starts_with(url, '/') AND NOT regexp_matches(url, '^/(assets|media|api)/') AND src <> dst
GROUP BY src, dst
