WITH rng AS (SELECT *, list_filter(event_params, lambda p: p.key = 'content')[1].value.string_value AS c1 FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14'),
sess AS (SELECT user_pseudo_id AS u, event_timestamp AS ts, CAST(make_timestamp(event_timestamp) AS DATE) AS d FROM rng WHERE event_name = 'session_start' AND user_pseudo_id IS NOT NULL),
per_day AS (SELECT d AS date, count(*) AS sessions FROM sess GROUP BY d),
firsts AS (SELECT CAST(make_timestamp(min(ts)) AS DATE) AS date FROM sess GROUP BY u),
first_days AS (SELECT date, count(*) AS n FROM firsts GROUP BY date),
aligned AS (SELECT p.date, CAST(p.sessions AS BIGINT) AS sessions, CAST(coalesce(f.n, 0) AS BIGINT) AS first_launches FROM per_day p LEFT JOIN first_days f ON p.date = f.date)
SELECT date, sessions, first_launches FROM aligned
