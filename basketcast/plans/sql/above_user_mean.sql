SELECT s.user_id, s.item_id, s.score FROM (SELECT o.user_id, o.item_id, list_dot_product(CAST(u.features AS DOUBLE[]), CAST(v.features AS DOUBLE[])) AS score
FROM (SELECT DISTINCT user_id, item_id FROM behavior_log) o
JOIN (SELECT DISTINCT user_id, features FROM user_factors WHERE model = 'item') u ON u.user_id = o.user_id
JOIN item_factors v ON v.item_id = o.item_id) s JOIN (SELECT user_id, avg(score) AS mean_score FROM (SELECT o.user_id, o.item_id, list_dot_product(CAST(u.features AS DOUBLE[]), CAST(v.features AS DOUBLE[])) AS score
FROM (SELECT DISTINCT user_id, item_id FROM behavior_log) o
JOIN (SELECT DISTINCT user_id, features FROM user_factors WHERE model = 'item') u ON u.user_id = o.user_id
JOIN item_factors v ON v.item_id = o.item_id) s GROUP BY user_id) m USING (user_id)
WHERE s.score > 1.2 * m.mean_score
