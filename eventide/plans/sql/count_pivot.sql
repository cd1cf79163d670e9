SELECT event_name, platform, CAST(count(*) AS BIGINT) AS events FROM app_events
WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14' AND (event_name IN ('ecommerce_purchase', 'view_item', 'search', 'checkout_progress', 'begin_check', 'add_to_cart') OR event_name = 'session_start') AND platform IS NOT NULL AND event_date IS NOT NULL
GROUP BY event_name, platform
