WITH rng AS (SELECT *, list_filter(event_params, lambda p: p.key = 'content')[1].value.string_value AS c1 FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14')
SELECT event_timestamp AS time, c1 AS content, CASE WHEN c1 IS NULL THEN NULL WHEN strpos(c1, 'city') > 0 THEN 'city''super'
      WHEN strpos(c1, 'friDay') > 0 OR strpos(c1, '全站商品') > 0 THEN 'friDay'
      WHEN strpos(c1, 'SOGO') > 0 THEN 'SOGO' WHEN strpos(c1, '遠東百貨') > 0 THEN '遠東百貨'
      WHEN strpos(c1, '愛買線上購物') > 0 THEN '愛買' ELSE 'Others' END AS store
FROM rng WHERE event_name = 'mt_home_banner_click' AND coalesce(len(list_filter(event_params, lambda p: p.key = 'content' AND (p.value.string_value LIKE '%anner@%'))) > 0, false)
