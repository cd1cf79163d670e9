WITH rng AS (SELECT *, list_filter(event_params, lambda p: p.key = 'content')[1].value.string_value AS c1 FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14'),
clicks AS (SELECT platform, CASE
      WHEN c1 IS NULL THEN NULL
      WHEN event_name = 'mt_home_banner_click' THEN CASE
        WHEN strpos(c1, 'f幣') > 0 THEN 'coin' WHEN strpos(c1, '折價券') > 0 THEN 'coupon'
        WHEN strpos(c1, '生活提案') > 0 THEN 'lifestyle' ELSE 'ad_banner' END
      WHEN event_name = 'mt_home_promo_click' THEN CASE WHEN strpos(c1, '喜好') > 0 THEN 'tag' ELSE 'deal' END
      WHEN event_name = 'mt_home_product_click' THEN CASE WHEN strpos(c1, '好康') > 0 THEN 'deal' ELSE 'product' END
      ELSE '' END AS category FROM rng WHERE event_name IN ('mt_home_promo_click', 'mt_home_banner_click', 'mt_home_product_click') AND platform IS NOT NULL AND c1 IS NOT NULL),
total AS (SELECT count(*) AS n FROM rng WHERE event_name = 'session_start'),
cats AS (
  SELECT category, count(*) FILTER (WHERE platform = 'ANDROID') AS android, count(*) FILTER (WHERE platform = 'IOS') AS ios, count(*) AS total
  FROM clicks GROUP BY category),
sess AS (
  SELECT 'Session Start' AS category, count(*) FILTER (WHERE platform = 'ANDROID') AS android,
         count(*) FILTER (WHERE platform = 'IOS') AS ios, count(*) AS total
  FROM rng WHERE event_name = 'session_start')
SELECT category, CAST(android AS BIGINT) AS android, CAST(ios AS BIGINT) AS ios, CAST(cats.total AS BIGINT) AS total,
       CASE WHEN t.n > 0 THEN round_even(CAST(cats.total AS DOUBLE) / t.n * 100 * 100, 0) / 100 END AS pct_of_sessions
FROM cats, total t
UNION ALL
SELECT category, CAST(android AS BIGINT), CAST(ios AS BIGINT), CAST(total AS BIGINT), CAST(NULL AS DOUBLE) FROM sess
