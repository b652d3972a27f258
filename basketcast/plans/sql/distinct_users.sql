SELECT user_id, count(*) AS n_rows FROM behavior_log GROUP BY user_id
