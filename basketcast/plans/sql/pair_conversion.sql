SELECT user_id, item_id,
       ((200 * (count(*) FILTER (WHERE behavior = 4)) + (count(*))) // (2 * (count(*)))) / 100.0 AS buy_rate,
       ((200 * (count(DISTINCT ts) FILTER (WHERE behavior = 4)) + (count(*))) // (2 * (count(*)))) / 100.0 AS buy_period_rate
FROM behavior_log GROUP BY user_id, item_id
