WITH e AS (
  SELECT user_pseudo_id AS u, event_timestamp AS t, event_name, CASE WHEN event_name = 'search' THEN list_filter(event_params, lambda p: p.key = 'search_term')[1].value.string_value END AS raw
  FROM app_events WHERE user_pseudo_id IS NOT NULL AND shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14'),
terms AS (
  SELECT DISTINCT u, t, trim(regexp_replace(lower(translate(raw, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　', '!"#$%&''()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ ')), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')) AS term
  FROM e WHERE raw IS NOT NULL),
times AS (SELECT u, t, lead(t) OVER (PARTITION BY u ORDER BY t) AS later FROM (SELECT DISTINCT u, t FROM terms WHERE term <> '')),
followed AS (
  SELECT times.u, times.t, coalesce(bool_or(event_name = 'view_item'), false) AS viewed, coalesce(bool_or(event_name = 'add_to_cart'), false) AS carted, coalesce(bool_or(event_name = 'ecommerce_purchase'), false) AS bought
  FROM times LEFT JOIN e ON e.u = times.u AND e.t BETWEEN times.t AND times.t + 1800000000 AND (later IS NULL OR e.t < later)
  GROUP BY times.u, times.t)
SELECT term, count(*) AS searches, count(*) FILTER (viewed) AS viewed, count(*) FILTER (carted) AS carted, count(*) FILTER (bought) AS bought,
       count(*) FILTER (NOT (viewed OR carted OR bought)) / count(*) * 100 AS dead_end_pct
FROM terms JOIN followed USING (u, t) WHERE term <> '' GROUP BY term
