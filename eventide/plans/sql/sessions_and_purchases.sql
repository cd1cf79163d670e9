SELECT event_name AS event, event_timestamp AS time FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14' AND event_name IN ('session_start', 'ecommerce_purchase')
