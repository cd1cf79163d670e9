WITH e AS (SELECT user_pseudo_id AS u, event_timestamp AS t, event_name = 'ecommerce_purchase' AS bought, lag(event_timestamp) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS before FROM app_events WHERE user_pseudo_id IS NOT NULL AND shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14'),
numbered AS (SELECT *, sum(CASE WHEN t - before <= 1800000000 THEN 0 ELSE 1 END) OVER (PARTITION BY u ORDER BY t RANGE UNBOUNDED PRECEDING) AS visit FROM e),
v AS (SELECT min(t) AS a, max(t) AS b, bool_or(bought) AS bought FROM numbered GROUP BY u, visit)
SELECT CAST(make_timestamp(a) AS DATE) AS date, count(*) AS visits, count(*) FILTER (a = b) AS bounces, avg(b - a) / 1e6 AS avg_seconds, count(*) FILTER (bought) AS buying_visits, count(*) FILTER (bought) / count(*) AS conversion_rate FROM v GROUP BY 1
