-- Every row of the log with its strictly parsed fields, or the reason why it has none.
SELECT line_id, server_name, received_at, f.ip, utc AS timestamp, f.method, f.url,
  try_cast(f.status AS INT) AS status, try_cast(f.bytes AS BIGINT) AS bytes, f.referer, f.user_agent,
  CASE
    WHEN trim(value, ' ') = '' THEN 'blank'
    WHEN coalesce(f.ip, '') = '' THEN 'bad_layout'
    WHEN utc IS NULL THEN 'bad_time'
  END AS reason
FROM (
  SELECT *, regexp_extract(
    value,
    '^(\S+) \S+ \S+ \[([\w:/]+\s[+-]\d{4})\] "(\S+) (\S+) \S+" (\d{3}) (\d+) "([^"]*)" "([^"]*)"',
    ['ip', 'time', 'method', 'url', 'status', 'bytes', 'referer', 'user_agent']
  ) AS f
  FROM access_log
)
LEFT JOIN ${log_times} ON text = f.time
