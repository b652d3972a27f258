SELECT user_id, item_id, behavior, ts, count(*) AS n_events
FROM behavior_log GROUP BY user_id, item_id, behavior, ts
