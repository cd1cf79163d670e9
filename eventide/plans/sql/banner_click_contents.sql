WITH rng AS (SELECT *, list_filter(event_params, lambda p: p.key = 'content')[1].value.string_value AS c1 FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14')
SELECT event_timestamp AS time, platform, c1 AS content FROM rng WHERE event_name = 'mt_home_banner_click' AND coalesce(len(list_filter(event_params, lambda p: p.key = 'content' AND (p.value.string_value LIKE '%anner@%'))) > 0, false)
