SELECT p.user_id, p.item_id,
       CASE WHEN (p.n_b1) > 0 THEN ((200 * (u.user_n_b1) + (p.n_b1)) // (2 * (p.n_b1))) / 100.0 ELSE -1.0 END AS cross_b1,
       CASE WHEN (p.n_b2) > 0 THEN ((200 * (u.user_n_b2) + (p.n_b2)) // (2 * (p.n_b2))) / 100.0 ELSE -1.0 END AS cross_b2,
       CASE WHEN (p.n_b3) > 0 THEN ((200 * (u.user_n_b3) + (p.n_b3)) // (2 * (p.n_b3))) / 100.0 ELSE -1.0 END AS cross_b3,
       CASE WHEN (p.n_b4) > 0 THEN ((200 * (u.user_n_b4) + (p.n_b4)) // (2 * (p.n_b4))) / 100.0 ELSE -1.0 END AS cross_b4
FROM (SELECT user_id, item_id,
       count(*) FILTER (WHERE behavior = 1) AS n_b1,
       count(*) FILTER (WHERE behavior = 2) AS n_b2,
       count(*) FILTER (WHERE behavior = 3) AS n_b3,
       count(*) FILTER (WHERE behavior = 4) AS n_b4
FROM behavior_log GROUP BY user_id, item_id) p
JOIN (SELECT user_id,
       count(*) FILTER (WHERE behavior = 1) AS user_n_b1,
       count(*) FILTER (WHERE behavior = 2) AS user_n_b2,
       count(*) FILTER (WHERE behavior = 3) AS user_n_b3,
       count(*) FILTER (WHERE behavior = 4) AS user_n_b4
FROM behavior_log GROUP BY user_id) u USING (user_id)
