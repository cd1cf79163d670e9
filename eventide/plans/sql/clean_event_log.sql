WITH events AS (SELECT DISTINCT * FROM app_events),
routed AS (
  SELECT shard_date,
         date_diff('day', CAST(make_timestamp(event_timestamp) + INTERVAL 8 HOUR AS DATE), shard_date) NOT BETWEEN 0 AND 3 AS bad_clock,
         coalesce(len(list_distinct(list_transform(event_params, lambda p: p.key)))
                  < len(list_filter(event_params, lambda p: p.key IS NOT NULL)), false) AS repeated_key
  FROM events),
kept AS (
  SELECT shard_date, count(*) AS events, count(*) FILTER (WHERE bad_clock) AS bad_clock,
         count(*) FILTER (WHERE repeated_key AND NOT bad_clock) AS repeated_key
  FROM routed GROUP BY shard_date),
stored AS (SELECT shard_date, count(*) AS stored FROM app_events GROUP BY shard_date)
SELECT shard_date, stored, stored - events AS repeats, bad_clock, repeated_key, events - bad_clock - repeated_key AS clean
FROM stored JOIN kept USING (shard_date)
