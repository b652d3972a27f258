SELECT user_id, item_id,
       count(*) FILTER (WHERE behavior = 1) > 0 AS has_b1,
       count(*) FILTER (WHERE behavior = 2) > 0 AS has_b2,
       count(*) FILTER (WHERE behavior = 3) > 0 AS has_b3,
       count(*) FILTER (WHERE behavior = 4) > 0 AS has_b4,
       count(*) FILTER (WHERE behavior = 4) >= 2 AS repeat_buy
FROM behavior_log GROUP BY user_id, item_id
