WITH rng AS (SELECT *, list_filter(event_params, lambda p: p.key = 'content')[1].value.string_value AS c1 FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14'),
sess AS (SELECT user_pseudo_id AS u, event_timestamp AS ts, CAST(make_timestamp(event_timestamp) AS DATE) AS d FROM rng WHERE event_name = 'session_start' AND user_pseudo_id IS NOT NULL),
per_day AS (SELECT d AS date, count(*) AS sessions FROM sess GROUP BY d),
firsts AS (SELECT CAST(make_timestamp(min(ts)) AS DATE) AS date FROM sess GROUP BY u),
first_days AS (SELECT date, count(*) AS n FROM firsts GROUP BY date),
aligned AS (SELECT p.date, CAST(p.sessions AS BIGINT) AS sessions, CAST(coalesce(f.n, 0) AS BIGINT) AS first_launches FROM per_day p LEFT JOIN first_days f ON p.date = f.date),
ranked AS (SELECT *, row_number() OVER (ORDER BY date) AS k FROM aligned),
ds AS (SELECT date, first_launches, sessions FROM ranked WHERE k > 2),
dp AS (WITH ev AS (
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
SELECT coalesce(ds.date, dp.date) AS date, ds.sessions AS user_sessions, ds.first_launches, dp.orders, dp.sessions,
       dp.conversion_rate, dp.revenue
FROM ds FULL OUTER JOIN dp ON ds.date = dp.date
