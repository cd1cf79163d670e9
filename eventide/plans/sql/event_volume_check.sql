WITH c AS (SELECT event_name, platform, shard_date, count(*) AS n FROM app_events WHERE platform IS NOT NULL GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series(DATE '2026-02-28', DATE '2026-04-14', INTERVAL 1 DAY)) AS DATE) AS date),
filled AS (SELECT date, p.event_name, p.platform, coalesce(n, 0) AS events FROM days CROSS JOIN (SELECT DISTINCT event_name, platform FROM c) p LEFT JOIN c ON c.event_name = p.event_name AND c.platform = p.platform AND shard_date = date),
usual AS (SELECT f.date, f.event_name, f.platform, f.events, median(g.events) AS usual FROM filled f JOIN filled g ON f.event_name = g.event_name AND f.platform = g.platform AND f.date - g.date IN (7, 14, 21, 28) WHERE f.date >= DATE '2026-03-29' GROUP BY ALL)
SELECT *, events / nullif(usual, 0) AS ratio FROM usual
