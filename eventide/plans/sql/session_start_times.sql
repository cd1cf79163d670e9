SELECT user_pseudo_id AS id, event_timestamp AS ts FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14' AND event_name = 'session_start'
