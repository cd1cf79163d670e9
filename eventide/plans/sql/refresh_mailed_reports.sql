WITH rng AS (SELECT *, list_filter(event_params, lambda p: p.key = 'content')[1].value.string_value AS c1 FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14'),
banners AS (
  SELECT substring(c1, strpos(c1, '@{') + 2, greatest(length(c1) - strpos(c1, '@{') - 2, 0)) AS topic, CASE WHEN c1 IS NULL THEN NULL WHEN strpos(c1, 'city') > 0 THEN 'city''super'
      WHEN strpos(c1, 'friDay') > 0 OR strpos(c1, '全站商品') > 0 THEN 'friDay'
      WHEN strpos(c1, 'SOGO') > 0 THEN 'SOGO' WHEN strpos(c1, '遠東百貨') > 0 THEN '遠東百貨'
      WHEN strpos(c1, '愛買線上購物') > 0 THEN '愛買' ELSE 'Others' END AS store FROM rng
  WHERE event_name = 'mt_home_banner_click' AND coalesce(len(list_filter(event_params, lambda p: p.key = 'content' AND (p.value.string_value LIKE '%anner@%'))) > 0, false) AND c1 IS NOT NULL),
pairs AS (SELECT topic, store, count(*) AS clicks FROM banners WHERE topic <> 'null' GROUP BY topic, store),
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
SELECT 'daily_purchases' AS report, CAST((SELECT count(*) FROM dp) AS BIGINT) AS row_count, '2026/03/15~2026/04/14' AS range_label
UNION ALL
SELECT 'top_banners', CAST(least((SELECT count(*) FROM pairs), 30) AS BIGINT), '2026/03/15~2026/04/14'
