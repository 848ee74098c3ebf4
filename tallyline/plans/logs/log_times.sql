-- Every valid time text in the log, with the UTC time that it names.
SELECT text, utc
FROM (
  SELECT text,
    try_strptime(text[1:20], '%d/%b/%Y:%H:%M:%S')
      - to_minutes(if(text[22] = '-', -1, 1) * (text[23:24]::INT * 60 + text[25:26]::INT)) AS utc
  FROM (
    SELECT DISTINCT
      unnest(regexp_extract_all(value, '\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}')) AS text
    FROM access_log
  )
  WHERE text[8:11] <> '0000' AND text[13:14] < '24' AND text[19:20] < '60'
    AND text[25:26] < '60' AND text[23:26] <= '1800'
)
WHERE utc IS NOT NULL
