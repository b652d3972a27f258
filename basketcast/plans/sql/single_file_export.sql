SELECT user_id, row_number() OVER (ORDER BY user_id) AS position FROM (SELECT DISTINCT user_id FROM behavior_log)
