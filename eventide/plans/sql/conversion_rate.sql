WITH d AS (SELECT CAST(make_timestamp(event_timestamp) AS DATE) AS date, count(*) FILTER (WHERE event_name = 'ecommerce_purchase') AS orders,
  count(*) FILTER (WHERE event_name = 'session_start') AS sessions
  FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14' AND event_name IN ('ecommerce_purchase', 'session_start') GROUP BY 1)
SELECT date, CAST(orders AS BIGINT) AS orders, CAST(sessions AS BIGINT) AS sessions, orders / sessions AS conversion_rate
FROM d WHERE orders > 0 AND sessions > 0
