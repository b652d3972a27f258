WITH g AS (SELECT item_id,
       count(*) FILTER (WHERE behavior = 1) AS n_b1,
       count(*) FILTER (WHERE behavior = 2) AS n_b2,
       count(*) FILTER (WHERE behavior = 3) AS n_b3,
       count(*) FILTER (WHERE behavior = 4) AS n_b4,
       count(DISTINCT ts) FILTER (WHERE behavior = 1) AS periods_b1,
       count(DISTINCT ts) FILTER (WHERE behavior = 2) AS periods_b2,
       count(DISTINCT ts) FILTER (WHERE behavior = 3) AS periods_b3,
       count(DISTINCT ts) FILTER (WHERE behavior = 4) AS periods_b4,
       count(*) AS n
FROM (SELECT DISTINCT user_id, item_id, behavior, ts FROM behavior_log) d GROUP BY item_id),
b AS (SELECT item_id,
       CAST(CASE WHEN count(DISTINCT user_id) FILTER (WHERE behavior = 4) >= 2
                 THEN count(DISTINCT user_id) FILTER (WHERE behavior = 4) ELSE -1 END AS BIGINT) AS buyer_count
FROM behavior_log GROUP BY item_id)
SELECT item_id, n_b1, n_b2, n_b3, n_b4, periods_b1, periods_b2, periods_b3, periods_b4,
       CASE WHEN (periods_b1) > 0 THEN ((200 * (n_b1) + (periods_b1)) // (2 * (periods_b1))) / 100.0 ELSE -1.0 END AS intensity_b1,
       CASE WHEN (periods_b2) > 0 THEN ((200 * (n_b2) + (periods_b2)) // (2 * (periods_b2))) / 100.0 ELSE -1.0 END AS intensity_b2,
       CASE WHEN (periods_b3) > 0 THEN ((200 * (n_b3) + (periods_b3)) // (2 * (periods_b3))) / 100.0 ELSE -1.0 END AS intensity_b3,
       CASE WHEN (periods_b4) > 0 THEN ((200 * (n_b4) + (periods_b4)) // (2 * (periods_b4))) / 100.0 ELSE -1.0 END AS intensity_b4,
       ((200 * (n_b4) + (n)) // (2 * (n))) / 100.0 AS buy_rate, ((200 * (periods_b4) + (n)) // (2 * (n))) / 100.0 AS buy_period_rate,
       n_b1 > 0 AS has_b1, n_b2 > 0 AS has_b2, n_b3 > 0 AS has_b3, n_b4 > 0 AS has_b4, n_b4 >= 2 AS repeat_buy,
       buyer_count
FROM g JOIN b USING (item_id)
