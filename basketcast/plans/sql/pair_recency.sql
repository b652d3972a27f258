SELECT user_id, item_id,
       CAST(date_diff('day', CAST(min(ts) AS DATE), DATE '2014-12-18') AS INTEGER) AS days_since_first,
       CAST(date_diff('day', CAST(max(ts) AS DATE), DATE '2014-12-18') AS INTEGER) AS days_since_last,
       CAST(coalesce(date_diff('day', CAST(min(ts) FILTER (WHERE behavior = 4) AS DATE), DATE '2014-12-18'), 0) AS INTEGER) AS days_since_first_buy,
       CAST(date_diff('day', CAST(min(ts) AS DATE), CAST(max(ts) AS DATE)) AS INTEGER) AS span_days
FROM behavior_log GROUP BY user_id, item_id
