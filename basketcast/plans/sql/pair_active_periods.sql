SELECT user_id, item_id,
       count(DISTINCT ts) FILTER (WHERE behavior = 1) AS periods_b1,
       count(DISTINCT ts) FILTER (WHERE behavior = 2) AS periods_b2,
       count(DISTINCT ts) FILTER (WHERE behavior = 3) AS periods_b3,
       count(DISTINCT ts) FILTER (WHERE behavior = 4) AS periods_b4
FROM behavior_log GROUP BY user_id, item_id
