SELECT platform, CAST(count(event_name) AS BIGINT) AS count FROM app_events WHERE event_name = 'session_start' AND shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14' GROUP BY platform
