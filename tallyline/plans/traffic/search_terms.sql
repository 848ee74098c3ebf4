WITH searches AS (
  SELECT ip, [piece[3:] FOR piece IN string_split(url[9:], '&') IF starts_with(piece, 'q=')][1] AS encoded
  FROM requests
  WHERE starts_with(url, '/search?')
)
SELECT regexp_replace(trim(lower(try(url_decode(replace(encoded, '+', ' ')))), ' '), ' +', ' ', 'g') AS term,
  count(*) AS searches, count(DISTINCT ip) AS clients
FROM searches
WHERE regexp_full_match(encoded, '([^%]|%[0-9A-Fa-f]{2})*')
GROUP BY term
HAVING term <> ''
