WITH r AS (SELECT * FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14'),
n AS (SELECT shard_date, count(*) AS row_count FROM r GROUP BY shard_date),
d AS (SELECT shard_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM r) GROUP BY shard_date)
SELECT n.shard_date, CAST(row_count AS BIGINT) AS row_count, CAST(distinct_rows AS BIGINT) AS distinct_rows,
       CAST(row_count - distinct_rows AS BIGINT) AS repeats
FROM n JOIN d ON n.shard_date = d.shard_date
