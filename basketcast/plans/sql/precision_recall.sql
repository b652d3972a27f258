WITH p AS (SELECT user_id, item_id FROM (SELECT user_id, item_id FROM behavior_log
WHERE behavior IN (3, 4) AND ts > TIMESTAMP '2014-11-18 00:00:00' AND ts <= TIMESTAMP '2014-12-18 00:00:00'
GROUP BY user_id, item_id
HAVING count(*) FILTER (WHERE behavior = 3) > 0 AND count(*) FILTER (WHERE behavior = 4) = 0) b WHERE item_id IN (SELECT item_id FROM item_catalog)),
t AS (SELECT DISTINCT user_id, item_id FROM behavior_log WHERE behavior = 4 AND ts >= TIMESTAMP '2014-12-18 00:00:00'),
c AS (
  SELECT (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM p)) AS n_predicted,
         (SELECT count(*) FROM t) AS n_truth,
         (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM p) x JOIN t USING (user_id, item_id)) AS n_hits
)
SELECT n_predicted, n_truth, n_hits,
       CASE WHEN n_predicted > 0 THEN n_hits / n_predicted END AS precision,
       CASE WHEN n_truth > 0 THEN n_hits / n_truth END AS recall
FROM c
