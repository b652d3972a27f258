SELECT user_id, item_id, behavior, geohash, category_id, ts FROM behavior_log
