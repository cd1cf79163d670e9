SELECT platform, event_timestamp AS time,
  CASE WHEN isnan(list_filter(event_params, lambda p: p.key = 'value')[1].value.double_value) THEN NULL ELSE list_filter(event_params, lambda p: p.key = 'value')[1].value.double_value END AS double_value, list_filter(event_params, lambda p: p.key = 'value')[1].value.int_value AS int_value,
  CASE WHEN isnan(list_filter(event_params, lambda p: p.key = 'price')[1].value.double_value) THEN NULL ELSE list_filter(event_params, lambda p: p.key = 'price')[1].value.double_value END AS double_price, list_filter(event_params, lambda p: p.key = 'price')[1].value.int_value AS int_price
FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14' AND event_name = 'ecommerce_purchase'
