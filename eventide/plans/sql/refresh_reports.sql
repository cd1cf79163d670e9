SELECT 'daily_sessions' AS report, CAST(count(*) AS BIGINT) AS row_count FROM (
  WITH rng AS (SELECT *, list_filter(event_params, lambda p: p.key = 'content')[1].value.string_value AS c1 FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14'),
  sess AS (SELECT user_pseudo_id AS u, event_timestamp AS ts, CAST(make_timestamp(event_timestamp) AS DATE) AS d FROM rng WHERE event_name = 'session_start' AND user_pseudo_id IS NOT NULL),
  per_day AS (SELECT d AS date, count(*) AS sessions FROM sess GROUP BY d),
  firsts AS (SELECT CAST(make_timestamp(min(ts)) AS DATE) AS date FROM sess GROUP BY u),
  first_days AS (SELECT date, count(*) AS n FROM firsts GROUP BY date),
  aligned AS (SELECT p.date, CAST(p.sessions AS BIGINT) AS sessions, CAST(coalesce(f.n, 0) AS BIGINT) AS first_launches FROM per_day p LEFT JOIN first_days f ON p.date = f.date),
  ranked AS (SELECT *, row_number() OVER (ORDER BY date) AS k FROM aligned)
  SELECT date, first_launches, sessions FROM ranked WHERE k > 2
)
UNION ALL
SELECT 'home_marketing' AS report, CAST(count(*) AS BIGINT) AS row_count FROM (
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
)
UNION ALL
SELECT 'events_per_session' AS report, CAST(count(*) AS BIGINT) AS row_count FROM (
  WITH counts AS (SELECT event_name, platform, count(*) AS events FROM app_events
    WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14' AND event_name IN ('add_to_cart', 'begin_check', 'ecommerce_purchase', 'search') AND platform IS NOT NULL AND event_date IS NOT NULL GROUP BY event_name, platform),
  sessions AS (SELECT platform, count(*) AS sessions FROM app_events
    WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14' AND event_name = 'session_start' AND platform IS NOT NULL AND event_date IS NOT NULL GROUP BY platform)
  SELECT c.event_name, c.platform, CAST(c.events AS BIGINT) AS events, CAST(coalesce(s.sessions, 0) AS BIGINT) AS sessions,
         CASE WHEN coalesce(s.sessions, 0) > 0 THEN round_even(CAST(c.events AS DOUBLE) / s.sessions * 100, 0) / 100 END AS per_session
  FROM counts c LEFT JOIN sessions s ON c.platform = s.platform
)
UNION ALL
SELECT 'search_source_mix' AS report, CAST(count(*) AS BIGINT) AS row_count FROM (
  WITH rng AS (SELECT *, list_filter(event_params, lambda p: p.key = 'content')[1].value.string_value AS c1 FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14'),
  ops AS (
    SELECT platform, CASE WHEN c1 IS NULL THEN NULL WHEN strpos(c1, 'history') > 0 THEN 'history'
        WHEN strpos(c1, 'popular') > 0 THEN 'popular' WHEN strpos(c1, 'ATT') > 0 THEN 'voice' ELSE 'unknown' END AS source FROM rng
    WHERE event_name = 'UIOperation' AND platform IS NOT NULL AND coalesce(len(list_filter(event_params, lambda p: p.key = 'content' AND (p.value.string_value LIKE '%search_use%'))) > 0, false) AND c1 IS NOT NULL),
  recorded AS (SELECT platform, source, count(*) AS searches FROM ops GROUP BY platform, source),
  searches AS (SELECT platform, count(*) AS n FROM rng WHERE event_name = 'search' AND platform IS NOT NULL AND event_date IS NOT NULL GROUP BY platform),
  op_totals AS (SELECT platform, sum(searches) AS n FROM recorded GROUP BY platform),
  keyboard AS (
    SELECT coalesce(s.platform, o.platform) AS platform, 'keyboard' AS source,
           CAST(coalesce(s.n, 0) - coalesce(o.n, 0) AS BIGINT) AS searches
    FROM searches s FULL OUTER JOIN op_totals o ON s.platform = o.platform),
  mix AS (SELECT platform, source, CAST(searches AS BIGINT) AS searches FROM recorded UNION ALL SELECT * FROM keyboard),
  shares AS (
    SELECT platform, source, searches,
           CASE WHEN sum(searches) OVER (PARTITION BY platform) > 0 AND min(searches) OVER (PARTITION BY platform) >= 0
                THEN CAST(searches AS DOUBLE) / sum(searches) OVER (PARTITION BY platform) * 100 END AS share
    FROM mix)
  SELECT platform, source, searches, round_even(share * 10, 0) / 10 AS share_pct FROM shares
)
UNION ALL
SELECT 'daily_purchases' AS report, CAST(count(*) AS BIGINT) AS row_count FROM (
  WITH ev AS (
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
  FROM daily WHERE orders > 0 AND sessions > 0
)
UNION ALL
SELECT 'top_banners' AS report, CAST(count(*) AS BIGINT) AS row_count FROM (
  WITH rng AS (SELECT *, list_filter(event_params, lambda p: p.key = 'content')[1].value.string_value AS c1 FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14'),
  banners AS (
    SELECT substring(c1, strpos(c1, '@{') + 2, greatest(length(c1) - strpos(c1, '@{') - 2, 0)) AS topic, CASE WHEN c1 IS NULL THEN NULL WHEN strpos(c1, 'city') > 0 THEN 'city''super'
        WHEN strpos(c1, 'friDay') > 0 OR strpos(c1, '全站商品') > 0 THEN 'friDay'
        WHEN strpos(c1, 'SOGO') > 0 THEN 'SOGO' WHEN strpos(c1, '遠東百貨') > 0 THEN '遠東百貨'
        WHEN strpos(c1, '愛買線上購物') > 0 THEN '愛買' ELSE 'Others' END AS store FROM rng
    WHERE event_name = 'mt_home_banner_click' AND coalesce(len(list_filter(event_params, lambda p: p.key = 'content' AND (p.value.string_value LIKE '%anner@%'))) > 0, false) AND c1 IS NOT NULL),
  pairs AS (SELECT topic, store, count(*) AS clicks FROM banners WHERE topic <> 'null' GROUP BY topic, store)
  SELECT topic, store, CAST(clicks AS BIGINT) AS clicks FROM pairs ORDER BY clicks DESC, topic, store LIMIT 30
)
