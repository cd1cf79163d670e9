WITH views AS (
  SELECT DISTINCT user_pseudo_id AS u, list_filter(event_params, lambda p: p.key = 'item_id')[1].value.string_value AS item
  FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14' AND event_name = 'view_item'),
shared AS (
  SELECT a.item AS item_id, b.item AS related_item, count(*) AS shared_users
  FROM views a JOIN views b ON a.u = b.u AND a.item <> b.item GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY shared_users DESC, related_item) AS INT) AS place, related_item, shared_users
FROM shared QUALIFY place <= 10
