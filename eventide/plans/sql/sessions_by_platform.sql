SELECT CAST(count(*) AS BIGINT) AS count, platform FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14' AND event_name = 'session_start' GROUP BY platform
