SELECT event_date AS date, event_name AS event, platform FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14' AND event_name IN ('ecommerce_purchase', 'search', 'begin_check', 'add_to_cart', 'session_start')
