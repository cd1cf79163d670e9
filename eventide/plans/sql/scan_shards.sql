SELECT shard_date, event_date, event_timestamp, event_name, platform, user_pseudo_id, event_params FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14'
