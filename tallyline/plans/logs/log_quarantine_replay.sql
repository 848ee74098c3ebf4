WITH rejected AS (
  SELECT DISTINCT line_id, reason, value
  FROM (SELECT DISTINCT line_id, reason FROM ${checked_lines} WHERE reason IS NOT NULL)
  JOIN access_log USING (line_id)
), recovered AS (
  SELECT line_id, f.ip, utc AS timestamp, f.method, f.url,
    try_cast(f.status AS INT) AS status, try_cast(f.bytes AS BIGINT) AS bytes,
    if(f.tail = '', NULL, f.referer) AS referer, if(f.tail = '', NULL, f.user_agent) AS user_agent
  FROM (
    SELECT line_id, regexp_extract(
      ltrim(value, ' '),
      '^(\S+) \S+ \S+ \[([\w:/]+\s[+-]\d{4})\] "(\S+) (\S+) \S+" (\d{3}) (\d+|-)( "([^"]*)" "([^"]*)"|\z)',
      ['ip', 'time', 'method', 'url', 'status', 'bytes', 'tail', 'referer', 'user_agent']
    ) AS f
    FROM rejected
  )
  JOIN ${log_times} ON text = f.time
)
SELECT rejected.line_id, reason, recovered.line_id IS NOT NULL AS recovered,
  ip, timestamp, method, url, status, bytes, referer, user_agent
FROM rejected LEFT JOIN recovered ON recovered.line_id = rejected.line_id
