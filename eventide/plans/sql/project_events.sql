SELECT event_name AS event, platform, event_timestamp AS time, user_pseudo_id AS user FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14'
