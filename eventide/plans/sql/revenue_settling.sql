WITH purchases AS (
  SELECT event_bundle_sequence_id, shard_date, CAST(make_timestamp(event_timestamp) AS DATE) AS date, list_filter(event_params, lambda p: p.key = 'value')[1].value AS v, list_filter(event_params, lambda p: p.key = 'price')[1].value AS p
  FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14' AND event_name = 'ecommerce_purchase'),
received AS (SELECT event_bundle_sequence_id, shard_date, min(received_timestamp) AS received FROM upload_receipts GROUP BY ALL),
known AS (SELECT date, list_filter([v.double_value, v.int_value, p.double_value, p.int_value], lambda x: NOT isnan(x) AND x <> 0)[1] AS amount, received FROM purchases LEFT JOIN received USING (event_bundle_sequence_id, shard_date))
SELECT date, CAST(h AS INT) AS hours_after,
       count(*) FILTER (WHERE received < epoch_us(CAST(date + 1 AS TIMESTAMP)) + h * 3600000000) AS orders,
       CAST(coalesce(sum(amount) FILTER (WHERE received < epoch_us(CAST(date + 1 AS TIMESTAMP)) + h * 3600000000), 0) AS DOUBLE) AS revenue,
       count(*) AS final_orders, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS final_revenue
FROM known, (SELECT unnest([0, 1, 6, 24, 72]) AS h) GROUP BY date, h
