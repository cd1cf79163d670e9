SELECT event_name, event_timestamp, platform, list_filter(event_params, lambda p: p.key = 'search_term')[1].value.string_value AS term
FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14' AND coalesce(len(list_filter(event_params, lambda p: p.key = 'search_term' AND (p.value.string_value LIKE '%折價券%' OR p.value.string_value LIKE '%f幣%'))) > 0, false)
