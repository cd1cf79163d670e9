WITH rng AS (SELECT *, list_filter(event_params, lambda p: p.key = 'content')[1].value.string_value AS c1 FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14'),
banners AS (
  SELECT user_pseudo_id AS clicker, event_timestamp AS clicked_at, substring(c1, strpos(c1, '@{') + 2, greatest(length(c1) - strpos(c1, '@{') - 2, 0)) AS topic, CASE WHEN c1 IS NULL THEN NULL WHEN strpos(c1, 'city') > 0 THEN 'city''super'
      WHEN strpos(c1, 'friDay') > 0 OR strpos(c1, '全站商品') > 0 THEN 'friDay'
      WHEN strpos(c1, 'SOGO') > 0 THEN 'SOGO' WHEN strpos(c1, '遠東百貨') > 0 THEN '遠東百貨'
      WHEN strpos(c1, '愛買線上購物') > 0 THEN '愛買' ELSE 'Others' END AS store FROM rng
  WHERE event_name = 'mt_home_banner_click' AND coalesce(len(list_filter(event_params, lambda p: p.key = 'content' AND (p.value.string_value LIKE '%anner@%'))) > 0, false) AND c1 IS NOT NULL),
amounts AS (
  SELECT row_number() OVER () AS id, user_pseudo_id AS buyer, event_timestamp AS bought_at,
         list_filter(event_params, lambda p: p.key = 'value')[1].value AS v, list_filter(event_params, lambda p: p.key = 'price')[1].value AS p
  FROM rng WHERE event_name = 'ecommerce_purchase'),
purchases AS (
  SELECT id, buyer, bought_at,
         list_filter([v.double_value, v.int_value, p.double_value, p.int_value], lambda x: NOT isnan(x) AND x <> 0)[1] AS amount
  FROM amounts),
clicks AS (SELECT * FROM banners WHERE topic <> 'null'),
credited AS (
  SELECT id, any_value(amount) AS amount, arg_min(struct_pack(topic, store), struct_pack(age := bought_at - clicked_at, topic, store)) AS banner
  FROM purchases JOIN clicks ON buyer = clicker AND bought_at - clicked_at BETWEEN 0 AND 7 * 24 * 3600000000
  GROUP BY id),
sold AS (SELECT banner.topic AS topic, banner.store AS store, count(*) AS orders, sum(amount) AS revenue FROM credited GROUP BY ALL),
pairs AS (SELECT topic, store, count(*) AS clicks FROM clicks GROUP BY ALL)
SELECT topic, store, clicks, coalesce(orders, 0) AS orders, CAST(coalesce(revenue, 0) AS DOUBLE) AS revenue
FROM pairs LEFT JOIN sold USING (topic, store)
