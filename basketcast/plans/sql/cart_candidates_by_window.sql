SELECT s.window_start, l.user_id, l.item_id
FROM (SELECT event_date AS window_start, idx FROM (SELECT d AS event_date, CAST(row_number() OVER (ORDER BY d) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT CAST(ts AS DATE) AS d FROM behavior_log)) a
WHERE idx % 7 = 0 AND idx < (SELECT count(DISTINCT CAST(ts AS DATE)) FROM behavior_log) - 1) s
JOIN behavior_log l
  ON l.behavior IN (3, 4) AND l.ts >= CAST(s.window_start AS TIMESTAMP) AND l.ts <= TIMESTAMP '2014-12-19 00:00:00'
WHERE l.item_id IN (SELECT item_id FROM item_catalog)
GROUP BY s.window_start, l.user_id, l.item_id
HAVING count(*) FILTER (WHERE l.behavior = 3) > 0 AND count(*) FILTER (WHERE l.behavior = 4) = 0
