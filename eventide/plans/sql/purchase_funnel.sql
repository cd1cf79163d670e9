WITH e AS (SELECT DISTINCT platform AS p, user_pseudo_id AS u, event_name AS n, event_timestamp AS t FROM app_events WHERE platform IS NOT NULL AND user_pseudo_id IS NOT NULL AND shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14'),
s1 AS (SELECT p, u, min(t) AS t FROM e WHERE n = 'view_item' GROUP BY p, u),
s2 AS (SELECT e.p, e.u, min(e.t) AS t FROM e JOIN s1 s ON e.p = s.p AND e.u = s.u AND e.t >= s.t WHERE n = 'add_to_cart' GROUP BY ALL),
s3 AS (SELECT e.p, e.u, min(e.t) AS t FROM e JOIN s2 s ON e.p = s.p AND e.u = s.u AND e.t >= s.t WHERE n = 'begin_check' GROUP BY ALL),
s4 AS (SELECT e.p, e.u, min(e.t) AS t FROM e JOIN s3 s ON e.p = s.p AND e.u = s.u AND e.t >= s.t WHERE n = 'checkout_progress' GROUP BY ALL),
s5 AS (SELECT e.p, e.u, min(e.t) AS t FROM e JOIN s4 s ON e.p = s.p AND e.u = s.u AND e.t >= s.t WHERE n = 'ecommerce_purchase' GROUP BY ALL),
steps(step, event_name) AS (VALUES (1, 'view_item'), (2, 'add_to_cart'), (3, 'begin_check'), (4, 'checkout_progress'), (5, 'ecommerce_purchase')),
reached AS (SELECT 1 AS step, p FROM s1 UNION ALL SELECT 2, p FROM s2 UNION ALL SELECT 3, p FROM s3 UNION ALL SELECT 4, p FROM s4 UNION ALL SELECT 5, p FROM s5),
counted AS (SELECT f.p AS platform, steps.step, event_name, count(reached.p) AS users FROM (SELECT DISTINCT p FROM s1) f CROSS JOIN steps LEFT JOIN reached ON reached.p = f.p AND reached.step = steps.step GROUP BY ALL)
SELECT *, users / first_value(users) OVER w * 100 AS pct_of_first, users / nullif(lag(users) OVER w, 0) * 100 AS pct_of_previous FROM counted WINDOW w AS (PARTITION BY platform ORDER BY step)
