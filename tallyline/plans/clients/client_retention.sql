WITH activity AS (
  SELECT DISTINCT ip, ts::DATE AS day, min(ts::DATE) OVER (PARTITION BY ip) AS cohort_day
  FROM ${client_requests}
),
cohorts AS (SELECT cohort_day, count(DISTINCT ip) AS cohort_size FROM activity GROUP BY cohort_day)
SELECT cohort_day, (day - cohort_day)::INT AS days_later, cohort_size, count(*) AS active,
  count(*) / cohort_size AS retention
FROM activity JOIN cohorts USING (cohort_day)
GROUP BY cohort_day, day, cohort_size
