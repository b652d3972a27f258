SELECT p.user_id, p.item_id FROM (SELECT user_id, item_id FROM (SELECT user_id, item_id FROM behavior_log
WHERE behavior IN (3, 4) AND ts > TIMESTAMP '2014-11-18 00:00:00' AND ts <= TIMESTAMP '2014-12-18 00:00:00'
GROUP BY user_id, item_id
HAVING count(*) FILTER (WHERE behavior = 3) > 0 AND count(*) FILTER (WHERE behavior = 4) = 0) b WHERE item_id IN (SELECT item_id FROM item_catalog)) p
JOIN (SELECT DISTINCT user_id, item_id FROM behavior_log WHERE behavior = 4 AND ts >= TIMESTAMP '2014-12-18 00:00:00') t USING (user_id, item_id)
