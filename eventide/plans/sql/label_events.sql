SELECT event_name, CASE WHEN strpos(event_name, 'add_to_cart') > 0 THEN 'Add to cart'
  WHEN strpos(event_name, 'checkout_progress') > 0 THEN 'Checkout step 2' WHEN strpos(event_name, 'ecommerce_purchase') > 0 THEN 'Purchase'
  WHEN strpos(event_name, 'search') > 0 THEN 'Search' WHEN strpos(event_name, 'view_item') > 0 THEN 'View item' END AS label
FROM (SELECT DISTINCT event_name FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14')
