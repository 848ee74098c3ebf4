-- Each address that some block covers, with the most specific such block.
WITH texts AS (
  SELECT DISTINCT ip AS text FROM requests
  UNION
  SELECT split_part(cidr, '/', 1) FROM ip_ranges
),
addresses AS (
  SELECT text, octets[1] * 16777216 + octets[2] * 65536 + octets[3] * 256 + octets[4] AS number
  FROM (
    SELECT text, try_cast(string_split(text, '.') AS BIGINT[]) AS octets
    FROM texts
    WHERE regexp_full_match(text, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
  )
  WHERE list_max(octets) <= 255
),
blocks AS (
  SELECT range_id, size, number - number % size AS first_address
  FROM (
    SELECT *, pow(2, 32 - try_cast(split_part(cidr, '/', 2) AS INT))::BIGINT AS size
    FROM ip_ranges JOIN addresses ON text = split_part(cidr, '/', 1)
    WHERE regexp_full_match(cidr, '[^/]*/[0-9]{1,2}') AND try_cast(split_part(cidr, '/', 2) AS INT) <= 32
  )
)
SELECT text AS ip, first(range_id ORDER BY size, range_id) AS range_id
FROM addresses JOIN blocks ON number >= first_address AND number < first_address + size
GROUP BY text
