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
SELECT platform, source, searches FROM mix
