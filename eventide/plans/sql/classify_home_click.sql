WITH rng AS (SELECT *, list_filter(event_params, lambda p: p.key = 'content')[1].value.string_value AS c1 FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14')
SELECT event_name AS event, platform, event_timestamp AS time, c1 AS content,
  CASE
      WHEN c1 IS NULL THEN NULL
      WHEN event_name = 'mt_home_banner_click' THEN CASE
        WHEN strpos(c1, 'f幣') > 0 THEN 'coin' WHEN strpos(c1, '折價券') > 0 THEN 'coupon'
        WHEN strpos(c1, '生活提案') > 0 THEN 'lifestyle' ELSE 'ad_banner' END
      WHEN event_name = 'mt_home_promo_click' THEN CASE WHEN strpos(c1, '喜好') > 0 THEN 'tag' ELSE 'deal' END
      WHEN event_name = 'mt_home_product_click' THEN CASE WHEN strpos(c1, '好康') > 0 THEN 'deal' ELSE 'product' END
      ELSE '' END AS category
FROM rng WHERE event_name IN ('mt_home_promo_click', 'mt_home_banner_click', 'mt_home_product_click')
