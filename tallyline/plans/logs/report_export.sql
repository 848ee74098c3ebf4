SELECT 'log_analysis_' || report AS directory, count(position) AS n_rows
FROM (
  SELECT unnest([
    'http_methods_distribution', 'response_code_distribution', 'top_10_ip_addresses',
    'hourly_traffic_pattern', 'top_10_accessed_urls'
  ]) AS report
)
LEFT JOIN ${traffic_reports} USING (report)
GROUP BY report
