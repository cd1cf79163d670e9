SELECT CAST(make_timestamp(event_timestamp) AS DATE) AS date, CAST(count(*) AS BIGINT) AS sessions FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14' AND event_name = 'session_start' AND user_pseudo_id IS NOT NULL GROUP BY 1
