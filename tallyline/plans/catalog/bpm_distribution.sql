SELECT bpm_range, count(*) AS song_count
FROM ${range_bucket}
GROUP BY bpm_range
ORDER BY bpm_range
