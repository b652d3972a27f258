SELECT DISTINCT user_id, item_id FROM behavior_log WHERE behavior = 4 AND ts >= TIMESTAMP '2014-12-18 00:00:00'
