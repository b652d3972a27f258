SELECT user_id, item_id, behavior, geohash, category_id, ts,
       CAST(date_diff('day', DATE '2014-11-18', CAST(ts AS DATE)) AS INTEGER) AS day_index
FROM behavior_log
