SELECT user_pseudo_id, event_timestamp, event_bundle_sequence_id, platform, geo.country AS country, app_info.version AS app_version
FROM app_events WHERE event_name = 'session_start' AND user_pseudo_id IS NOT NULL AND shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14'
QUALIFY row_number() OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp, event_bundle_sequence_id, platform NULLS LAST, geo.country NULLS LAST, app_info.version NULLS LAST) = 1
