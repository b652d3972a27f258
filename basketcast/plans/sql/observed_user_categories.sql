SELECT DISTINCT user_id, category_id FROM behavior_log
