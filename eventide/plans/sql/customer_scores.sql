WITH purchases AS (
  SELECT user_pseudo_id, event_timestamp, list_filter(event_params, lambda p: p.key = 'value')[1].value AS v, list_filter(event_params, lambda p: p.key = 'price')[1].value AS p
  FROM (SELECT DISTINCT * FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14' AND event_name = 'ecommerce_purchase' AND user_pseudo_id IS NOT NULL)),
buyers AS (
  SELECT user_pseudo_id, max(CAST(make_timestamp(event_timestamp) AS DATE)) AS last_purchase, count(*) AS orders,
         round(CAST(coalesce(sum(list_filter([v.double_value, v.int_value, p.double_value, p.int_value], lambda x: NOT isnan(x) AND x <> 0)[1]), 0) AS DOUBLE), 2) AS revenue
  FROM purchases GROUP BY ALL)
SELECT *, CAST(1 + (rank() OVER (ORDER BY last_purchase) - 1) * 5 // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + (rank() OVER (ORDER BY orders) - 1) * 5 // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + (rank() OVER (ORDER BY revenue) - 1) * 5 // count(*) OVER () AS INT) AS money_score
FROM buyers
