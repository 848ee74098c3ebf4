WITH views AS (SELECT * FROM requests WHERE method = 'GET' AND status = 200),
events AS (
  SELECT 'search' AS kind, url[9:] AS parameters FROM views WHERE starts_with(url, '/search?')
  UNION ALL
  SELECT if(starts_with(url, '/product/'), 'product', 'further'), referer[29:]
  FROM views
  WHERE starts_with(referer, 'https://shop.example/search?') AND regexp_matches(url, '^/(product/|search[?])')
),
encodings AS (
  SELECT kind, [piece[3:] FOR piece IN string_split(parameters, '&') IF starts_with(piece, 'q=')][1] AS encoded
  FROM events
)
SELECT regexp_replace(trim(lower(try(url_decode(replace(encoded, '+', ' ')))), ' '), ' +', ' ', 'g') AS term,
  count(*) FILTER (kind = 'search') AS searches,
  count(*) FILTER (kind = 'product') AS product_clicks,
  count(*) FILTER (kind = 'further') AS further_searches,
  product_clicks / searches AS clicks_per_search
FROM encodings
WHERE regexp_full_match(encoded, '([^%]|%[0-9A-Fa-f]{2})*')
GROUP BY term
HAVING term <> '' AND searches > 0
