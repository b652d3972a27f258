WITH dates AS (SELECT DISTINCT CAST(ts AS DATE) AS s FROM behavior_log),
truth AS (SELECT DISTINCT user_id, item_id FROM behavior_log WHERE behavior = 4 AND ts >= TIMESTAMP '2014-12-18 00:00:00'),
pred AS (
  SELECT d.s, l.user_id, l.item_id
  FROM dates d
  JOIN behavior_log l
    ON l.behavior IN (3, 4) AND l.ts > CAST(d.s AS TIMESTAMP) AND l.ts <= TIMESTAMP '2014-12-18 00:00:00'
  WHERE l.item_id IN (SELECT item_id FROM item_catalog)
  GROUP BY d.s, l.user_id, l.item_id
  HAVING count(*) FILTER (WHERE l.behavior = 3) > 0 AND count(*) FILTER (WHERE l.behavior = 4) = 0
),
per AS (
  SELECT d.s,
         count(p.user_id) AS n_predicted,
         count(t.user_id) AS n_hits
  FROM dates d
  LEFT JOIN pred p ON p.s = d.s
  LEFT JOIN truth t ON t.user_id = p.user_id AND t.item_id = p.item_id
  GROUP BY d.s
)
SELECT s AS window_start, n_predicted, (SELECT count(*) FROM truth) AS n_truth, n_hits,
       CASE WHEN n_predicted > 0 THEN n_hits / n_predicted END AS precision,
       CASE WHEN (SELECT count(*) FROM truth) > 0 THEN n_hits / (SELECT count(*) FROM truth) END AS recall
FROM per
