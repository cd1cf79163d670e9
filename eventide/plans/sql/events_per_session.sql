WITH counts AS (SELECT event_name, platform, count(*) AS events FROM app_events
  WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14' AND event_name IN ('add_to_cart', 'begin_check', 'ecommerce_purchase', 'search') AND platform IS NOT NULL AND event_date IS NOT NULL GROUP BY event_name, platform),
sessions AS (SELECT platform, count(*) AS sessions FROM app_events
  WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14' AND event_name = 'session_start' AND platform IS NOT NULL AND event_date IS NOT NULL GROUP BY platform)
SELECT c.event_name, c.platform, CAST(c.events AS BIGINT) AS events, CAST(coalesce(s.sessions, 0) AS BIGINT) AS sessions,
       CASE WHEN coalesce(s.sessions, 0) > 0 THEN round_even(CAST(c.events AS DOUBLE) / s.sessions * 100, 0) / 100 END AS per_session
FROM counts c LEFT JOIN sessions s ON c.platform = s.platform
