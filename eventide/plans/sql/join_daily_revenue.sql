WITH d AS (SELECT CAST(make_timestamp(event_timestamp) AS DATE) AS date, count(*) FILTER (WHERE event_name = 'ecommerce_purchase') AS orders,
  count(*) FILTER (WHERE event_name = 'session_start') AS sessions,
  sum(CASE WHEN event_name = 'ecommerce_purchase' THEN coalesce(CASE WHEN NOT isnan(CAST(list_filter(event_params, lambda p: p.key = 'value')[1].value.double_value AS DOUBLE)) AND CAST(list_filter(event_params, lambda p: p.key = 'value')[1].value.double_value AS DOUBLE) <> 0 THEN CAST(list_filter(event_params, lambda p: p.key = 'value')[1].value.double_value AS DOUBLE) END, CASE WHEN NOT isnan(CAST(list_filter(event_params, lambda p: p.key = 'value')[1].value.int_value AS DOUBLE)) AND CAST(list_filter(event_params, lambda p: p.key = 'value')[1].value.int_value AS DOUBLE) <> 0 THEN CAST(list_filter(event_params, lambda p: p.key = 'value')[1].value.int_value AS DOUBLE) END, CASE WHEN NOT isnan(CAST(list_filter(event_params, lambda p: p.key = 'price')[1].value.double_value AS DOUBLE)) AND CAST(list_filter(event_params, lambda p: p.key = 'price')[1].value.double_value AS DOUBLE) <> 0 THEN CAST(list_filter(event_params, lambda p: p.key = 'price')[1].value.double_value AS DOUBLE) END, CASE WHEN NOT isnan(CAST(list_filter(event_params, lambda p: p.key = 'price')[1].value.int_value AS DOUBLE)) AND CAST(list_filter(event_params, lambda p: p.key = 'price')[1].value.int_value AS DOUBLE) <> 0 THEN CAST(list_filter(event_params, lambda p: p.key = 'price')[1].value.int_value AS DOUBLE) END) END) AS revenue
  FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14' AND event_name IN ('ecommerce_purchase', 'session_start') GROUP BY 1)
SELECT date, orders / sessions AS conversion_rate, CAST(coalesce(revenue, 0) AS DOUBLE) / 1e6 AS revenue_millions
FROM d WHERE orders > 0 AND sessions > 0
