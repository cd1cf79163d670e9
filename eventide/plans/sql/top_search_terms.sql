WITH raw AS (
  SELECT list_filter(event_params, lambda p: p.key = 'search_term')[1].value.string_value AS raw
  FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14' AND event_name = 'search'),
terms AS (
  SELECT raw, regexp_replace(translate(raw, '！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～　', '!"#$%&''()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\]^_`abcdefghijklmnopqrstuvwxyz{|}~ '), '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') AS term
  FROM raw WHERE raw IS NOT NULL)
SELECT term, CAST(count(*) AS BIGINT) AS searches, CAST(count(DISTINCT raw) AS BIGINT) AS variants
FROM terms WHERE term <> ''
GROUP BY term ORDER BY searches DESC, term LIMIT 20
