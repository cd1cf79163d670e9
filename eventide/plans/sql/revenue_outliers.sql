WITH purchases AS (
  SELECT event_timestamp AS t, list_filter(event_params, lambda p: p.key = 'value')[1].value AS v, list_filter(event_params, lambda p: p.key = 'price')[1].value AS p
  FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14' AND event_name = 'ecommerce_purchase'),
amounts AS (SELECT CAST(make_timestamp(t) AS DATE) AS date, CAST(list_filter([v.double_value, v.int_value, p.double_value, p.int_value], lambda x: NOT isnan(x) AND x <> 0)[1] AS DOUBLE) AS amount FROM purchases),
judged AS (SELECT *, coalesce(abs(amount) > 50 * (SELECT median(abs(amount)) FROM amounts), false) AS suspicious FROM amounts)
SELECT date, count(*) AS orders, coalesce(sum(amount), 0) AS revenue, count(*) FILTER (suspicious) AS suspicious,
       coalesce(sum(amount) FILTER (NOT suspicious), 0) AS plausible_revenue
FROM judged GROUP BY date
