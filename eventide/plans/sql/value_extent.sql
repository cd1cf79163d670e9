SELECT min(event_timestamp) / 1e6 AS begin_time, max(event_timestamp) / 1e6 AS finish_time FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14' AND event_name = 'session_start'
