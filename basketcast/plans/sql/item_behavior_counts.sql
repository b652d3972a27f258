SELECT item_id, n_b1, n_b2, n_b3, n_b4 FROM (SELECT item_id,
       count(*) FILTER (WHERE behavior = 1) AS n_b1,
       count(*) FILTER (WHERE behavior = 2) AS n_b2,
       count(*) FILTER (WHERE behavior = 3) AS n_b3,
       count(*) FILTER (WHERE behavior = 4) AS n_b4,
       count(DISTINCT ts) FILTER (WHERE behavior = 1) AS periods_b1,
       count(DISTINCT ts) FILTER (WHERE behavior = 2) AS periods_b2,
       count(DISTINCT ts) FILTER (WHERE behavior = 3) AS periods_b3,
       count(DISTINCT ts) FILTER (WHERE behavior = 4) AS periods_b4,
       count(*) AS n
FROM (SELECT DISTINCT user_id, item_id, behavior, ts FROM behavior_log) d GROUP BY item_id) g
