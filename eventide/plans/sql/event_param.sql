SELECT event_name, event_timestamp, user_pseudo_id, list_filter(event_params, lambda p: p.key = 'content')[1].value.string_value AS content, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id
FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14'
