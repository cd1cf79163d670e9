SELECT shard_date, CAST(count(*) AS BIGINT) AS events,
  CAST(count(*) FILTER (WHERE CAST(make_timestamp(event_timestamp) + INTERVAL 8 HOUR AS DATE) < shard_date) AS BIGINT) AS earlier,
  CAST(count(*) FILTER (WHERE CAST(make_timestamp(event_timestamp) + INTERVAL 8 HOUR AS DATE) > shard_date) AS BIGINT) AS later
FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14' GROUP BY shard_date
