WITH r AS (SELECT event_name, event_timestamp, user_pseudo_id, event_params FROM app_events WHERE shard_date BETWEEN DATE '2026-03-15' AND DATE '2026-04-14' AND len(event_params) > 0),
e AS (SELECT event_name, event_timestamp, user_pseudo_id, unnest(range(1, len(event_params) + 1)) AS i, event_params FROM r)
SELECT event_name, event_timestamp, user_pseudo_id, CAST(i AS INTEGER) AS entry_index,
       event_params[i].key AS key, event_params[i].value.string_value AS string_value,
       event_params[i].value.int_value AS int_value, event_params[i].value.double_value AS double_value
FROM e
