WITH rng AS (SELECT *, list_filter(event_params, lambda p: p.key = 'content')[1].value.string_value AS c1 FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14')
SELECT platform, c1 AS content, CASE WHEN c1 IS NULL THEN NULL WHEN strpos(c1, 'history') > 0 THEN 'history'
      WHEN strpos(c1, 'popular') > 0 THEN 'popular' WHEN strpos(c1, 'ATT') > 0 THEN 'voice' ELSE 'unknown' END AS source
FROM rng WHERE event_name = 'UIOperation' AND coalesce(len(list_filter(event_params, lambda p: p.key = 'content' AND (p.value.string_value LIKE '%search_use%'))) > 0, false)
