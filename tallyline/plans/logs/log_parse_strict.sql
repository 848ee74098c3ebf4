SELECT * EXCLUDE (server_name, received_at, reason)
FROM ${checked_lines}
WHERE reason IS NULL
