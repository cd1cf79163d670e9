SELECT event_timestamp, shard_date, CAST(make_timestamp(event_timestamp) + INTERVAL 8 HOUR AS DATE) AS local_date FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14'
