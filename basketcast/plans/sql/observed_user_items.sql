SELECT DISTINCT user_id, item_id FROM behavior_log
