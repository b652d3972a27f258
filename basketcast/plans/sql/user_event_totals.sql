SELECT user_id,
       count(*) FILTER (WHERE behavior = 1) AS user_n_b1,
       count(*) FILTER (WHERE behavior = 2) AS user_n_b2,
       count(*) FILTER (WHERE behavior = 3) AS user_n_b3,
       count(*) FILTER (WHERE behavior = 4) AS user_n_b4
FROM behavior_log GROUP BY user_id
