WITH r AS (SELECT user_pseudo_id FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14'),
d AS (SELECT user_pseudo_id, count(*) AS events FROM r WHERE user_pseudo_id IS NOT NULL GROUP BY 1)
SELECT user_pseudo_id, CAST(events AS BIGINT) AS events, events / (SELECT count(*) FROM r) * 100 AS share_pct
FROM d ORDER BY events DESC, user_pseudo_id LIMIT 10
