WITH active AS (SELECT DISTINCT user_pseudo_id AS u, CAST(make_timestamp(event_timestamp) AS DATE) AS d FROM app_events WHERE event_name = 'session_start' AND user_pseudo_id IS NOT NULL AND shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14'),
firsts AS (SELECT u, min(d) AS cohort_date FROM active GROUP BY u),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM firsts GROUP BY cohort_date)
SELECT cohort_date, CAST(d - cohort_date AS INT) AS days_later, cohort_size, count(*) AS users, count(*) / any_value(cohort_size) * 100 AS retention_pct
FROM active JOIN firsts USING (u) JOIN sizes USING (cohort_date) GROUP BY cohort_date, d, cohort_size
