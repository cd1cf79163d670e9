WITH purchases AS (
  SELECT
    CAST(make_timestamp(event_timestamp) AS DATE) AS date,
    upper(trim(list_filter(event_params, lambda p: p.key = 'currency')[1].value.string_value, E' \t\n\r\u3000\u00a0')) AS currency,
    list_filter(event_params, lambda p: p.key = 'value')[1].value AS value,
    list_filter(event_params, lambda p: p.key = 'price')[1].value AS price
  FROM app_events
  WHERE event_name = 'ecommerce_purchase' AND shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14'
), amounts AS (
  SELECT date, currency,
    coalesce(
      CASE WHEN NOT isnan(value.double_value) AND value.double_value <> 0 THEN value.double_value END,
      CAST(nullif(value.int_value, 0) AS DOUBLE),
      CASE WHEN NOT isnan(price.double_value) AND price.double_value <> 0 THEN price.double_value END,
      CAST(nullif(price.int_value, 0) AS DOUBLE)
    ) AS amount
  FROM purchases
)
SELECT
  date,
  count(*) AS orders,
  coalesce(sum(CASE currency WHEN 'TWD' THEN amount WHEN 'USD' THEN amount * 32 END), 0.0) AS revenue_twd,
  count(*) FILTER (WHERE amount IS NOT NULL AND (currency IS NULL OR currency NOT IN ('TWD', 'USD'))) AS unconverted
FROM amounts
GROUP BY date
