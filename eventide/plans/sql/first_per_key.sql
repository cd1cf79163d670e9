SELECT user_pseudo_id, min(event_timestamp) AS first_ts, CAST(make_timestamp(min(event_timestamp)) AS DATE) AS first_date
FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14' AND event_name = 'session_start' AND user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id
