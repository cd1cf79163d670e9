SELECT platform, CAST(count(*) AS BIGINT) AS searches FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14' AND event_name = 'search' AND platform IS NOT NULL AND event_date IS NOT NULL GROUP BY platform
