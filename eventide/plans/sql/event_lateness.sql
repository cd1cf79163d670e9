SELECT shard_date, CAST(datediff('day', CAST(make_timestamp(event_timestamp) + INTERVAL 8 HOUR AS DATE), shard_date) AS INTEGER) AS days_late,
       CAST(count(*) AS BIGINT) AS events
FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14'
GROUP BY 1, 2
