SELECT user_id, item_id, behavior, geohash, category_id, ts FROM behavior_log
WHERE behavior IN (3, 4) AND ts >= TIMESTAMP '2014-11-18 00:00:00' AND ts <= TIMESTAMP '2014-12-19 00:00:00'
