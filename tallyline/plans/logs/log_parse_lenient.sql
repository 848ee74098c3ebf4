SELECT line_id,
  regexp_extract(value, '^(\S+)', 1) AS ip,
  regexp_extract(value, '\[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]', 1) AS timestamp,
  regexp_extract(value, '"(\S+)', 1) AS method,
  regexp_extract(value, '"\S+ (\S+)', 1) AS url,
  try_cast(regexp_extract(value, '" (\d{3})', 1) AS INT) AS status,
  try_cast(regexp_extract(value, '" \d{3} (\d+)', 1) AS BIGINT) AS bytes,
  regexp_extract(value, '" \d{3} \d+ "(.*?)"', 1) AS referer,
  regexp_extract(value, '" \d{3} \d+ ".*?" "(.*?)"', 1) AS user_agent
FROM access_log
