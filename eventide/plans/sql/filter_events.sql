SELECT event_name, platform, user_pseudo_id, event_timestamp FROM app_events
WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14' AND ((event_name IN ('add_to_cart', 'begin_check', 'checkout_progress') AND platform = 'IOS') OR event_name = 'ecommerce_purchase')
