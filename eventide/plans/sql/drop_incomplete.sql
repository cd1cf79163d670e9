WITH rng AS (SELECT *, list_filter(event_params, lambda p: p.key = 'content')[1].value.string_value AS c1 FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14')
SELECT event_name AS event, platform, event_timestamp AS time, c1 AS content FROM rng WHERE event_name IN ('mt_home_promo_click', 'mt_home_banner_click', 'mt_home_product_click') AND platform IS NOT NULL AND c1 IS NOT NULL
