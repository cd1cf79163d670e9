-- As of 2026-04-15 09:00 UTC.
WITH e AS (
  SELECT user_pseudo_id AS u, event_timestamp AS t, event_name, event_params AS params, epoch_us(TIMESTAMP '2026-04-15 09:00:00') AS now
  FROM (SELECT * FROM app_events UNION ALL BY NAME SELECT * FROM app_events_intraday)
  WHERE user_pseudo_id IS NOT NULL AND event_timestamp <= epoch_us(TIMESTAMP '2026-04-15 09:00:00')),
adds AS (SELECT u, list_filter(params, lambda p: p.key = 'item_id')[1].value.string_value AS item, max(t) AS t, any_value(now) AS now FROM e WHERE event_name = 'add_to_cart' GROUP BY ALL),
lefts AS (
  SELECT *, max(t) OVER (PARTITION BY u) AS newest FROM adds
  WHERE item IS NOT NULL AND t >= now - 604800000000 AND NOT EXISTS (FROM e WHERE e.u = adds.u AND e.event_name = 'ecommerce_purchase' AND e.t >= adds.t))
SELECT u AS user_pseudo_id, item AS item_id, t AS last_added FROM lefts
WHERE newest <= now - 3600000000 AND NOT EXISTS (
  FROM e WHERE e.u = lefts.u AND e.event_name = 'notification_receive' AND e.t >= newest AND list_filter(params, lambda p: p.key = 'message_name')[1].value.string_value = 'cart_reminder')
