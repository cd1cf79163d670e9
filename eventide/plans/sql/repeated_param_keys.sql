WITH r AS (SELECT row_number() OVER () AS rid, event_name, event_params FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14'),
k AS (SELECT rid, event_name, unnest(event_params).key AS key FROM r),
n AS (SELECT rid, event_name, key, count(*) AS n FROM k WHERE key IS NOT NULL GROUP BY rid, event_name, key HAVING count(*) >= 2)
SELECT event_name, key, CAST(count(*) AS BIGINT) AS events, CAST(max(n) AS BIGINT) AS max_entries FROM n GROUP BY event_name, key
