WITH dp AS (WITH ev AS (
  SELECT event_name, CAST(make_timestamp(event_timestamp) AS DATE) AS d, CASE WHEN event_name = 'ecommerce_purchase' THEN coalesce(CASE WHEN NOT isnan(CAST(list_filter(event_params, lambda p: p.key = 'value')[1].value.double_value AS DOUBLE)) AND CAST(list_filter(event_params, lambda p: p.key = 'value')[1].value.double_value AS DOUBLE) <> 0 THEN CAST(list_filter(event_params, lambda p: p.key = 'value')[1].value.double_value AS DOUBLE) END, CASE WHEN NOT isnan(CAST(list_filter(event_params, lambda p: p.key = 'value')[1].value.int_value AS DOUBLE)) AND CAST(list_filter(event_params, lambda p: p.key = 'value')[1].value.int_value AS DOUBLE) <> 0 THEN CAST(list_filter(event_params, lambda p: p.key = 'value')[1].value.int_value AS DOUBLE) END, CASE WHEN NOT isnan(CAST(list_filter(event_params, lambda p: p.key = 'price')[1].value.double_value AS DOUBLE)) AND CAST(list_filter(event_params, lambda p: p.key = 'price')[1].value.double_value AS DOUBLE) <> 0 THEN CAST(list_filter(event_params, lambda p: p.key = 'price')[1].value.double_value AS DOUBLE) END, CASE WHEN NOT isnan(CAST(list_filter(event_params, lambda p: p.key = 'price')[1].value.int_value AS DOUBLE)) AND CAST(list_filter(event_params, lambda p: p.key = 'price')[1].value.int_value AS DOUBLE) <> 0 THEN CAST(list_filter(event_params, lambda p: p.key = 'price')[1].value.int_value AS DOUBLE) END) END AS amount
  FROM app_events
  WHERE (event_name = 'ecommerce_purchase' AND shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14') OR (event_name = 'session_start' AND shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14')),
daily AS (
  SELECT d AS date,
         count(*) FILTER (WHERE event_name = 'ecommerce_purchase') AS orders,
         count(*) FILTER (WHERE event_name = 'session_start') AS sessions,
         coalesce(sum(amount), 0) AS revenue
  FROM ev GROUP BY d)
SELECT date, CAST(orders AS BIGINT) AS orders, CAST(sessions AS BIGINT) AS sessions,
       orders / sessions AS conversion_rate, CAST(revenue AS DOUBLE) AS revenue,
       CAST(revenue AS DOUBLE) / 1e6 AS revenue_millions
FROM daily WHERE orders > 0 AND sessions > 0)
SELECT date, strftime(date, '%Y%m%d') AS day_key, CAST(month(date) AS VARCHAR) || '/' || CAST(day(date) AS VARCHAR) AS day_label,
       '2026/03/15~2026/04/14' AS range_label FROM dp
