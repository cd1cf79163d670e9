WITH rng AS (SELECT *, list_filter(event_params, lambda p: p.key = 'content')[1].value.string_value AS c1 FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14'),
clicks AS (SELECT row_number() OVER () AS rid, event_name, c1 FROM rng WHERE event_name IN ('mt_home_promo_click', 'mt_home_banner_click', 'mt_home_product_click') AND c1 IS NOT NULL),
rules AS (SELECT * FROM label_rules WHERE rule_set = 'home_click'),
hits AS (
  SELECT c.rid, r.label, row_number() OVER (PARTITION BY c.rid ORDER BY r.priority, r.rule_id) AS k
  FROM clicks c JOIN rules r
    ON (r.event_name IS NULL OR r.event_name = c.event_name) AND (r.match_text IS NULL OR strpos(c.c1, r.match_text) > 0))
SELECT c.event_name AS event, c.c1 AS content, h.label FROM clicks c LEFT JOIN hits h ON h.rid = c.rid AND h.k = 1
