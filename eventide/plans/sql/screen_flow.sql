WITH e AS (
  SELECT user_pseudo_id AS u, event_timestamp AS t, CASE WHEN event_name = 'screen_view' THEN list_filter(event_params, lambda p: p.key = 'firebase_screen_class')[1].value.string_value END AS screen,
         lag(event_timestamp) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS before
  FROM app_events WHERE user_pseudo_id IS NOT NULL AND shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14'),
numbered AS (SELECT *, sum(CASE WHEN t - before <= 1800000000 THEN 0 ELSE 1 END) OVER (PARTITION BY u ORDER BY t RANGE UNBOUNDED PRECEDING) AS visit FROM e),
seen AS (SELECT u, visit, screen, lag(screen) OVER w AS previous, lead(screen) OVER w AS following FROM numbered WHERE screen IS NOT NULL WINDOW w AS (PARTITION BY u, visit ORDER BY t, screen)),
moves AS (
  SELECT previous AS screen, screen AS next_screen FROM seen WHERE previous IS DISTINCT FROM screen
  UNION ALL SELECT screen, NULL FROM seen WHERE following IS NULL)
SELECT screen, next_screen, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY screen) * 100 AS share_pct
FROM moves GROUP BY screen, next_screen
