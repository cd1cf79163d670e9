WITH active AS (SELECT DISTINCT user_pseudo_id AS u, CAST(make_timestamp(event_timestamp) AS DATE) AS d FROM app_events WHERE event_name = 'session_start' AND user_pseudo_id IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(DATE '2026-03-28', DATE '2026-04-14', INTERVAL 1 DAY)) AS DATE) AS date),
counted AS (SELECT date, count(DISTINCT u) FILTER (d = date) AS daily_users, count(DISTINCT u) FILTER (d > date - 7) AS weekly_users, count(DISTINCT u) AS monthly_users
FROM days LEFT JOIN active ON d BETWEEN date - 27 AND date GROUP BY date)
SELECT *, daily_users / nullif(monthly_users, 0) AS stickiness FROM counted
