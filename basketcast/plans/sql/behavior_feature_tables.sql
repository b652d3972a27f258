SELECT 'pair' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT user_id, item_id FROM behavior_log)
UNION ALL SELECT 'pair_cross', count(*) FROM (SELECT DISTINCT user_id, item_id FROM behavior_log)
UNION ALL SELECT 'user', count(DISTINCT user_id) FROM behavior_log
UNION ALL SELECT 'item', count(DISTINCT item_id) FROM behavior_log
