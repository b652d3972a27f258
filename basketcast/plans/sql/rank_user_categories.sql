SELECT user_id, list(category_id ORDER BY score DESC, category_id ASC) AS categories
FROM (SELECT o.user_id, o.category_id, list_dot_product(CAST(u.features AS DOUBLE[]), CAST(v.features AS DOUBLE[])) AS score
FROM (SELECT DISTINCT user_id, category_id FROM behavior_log) o
JOIN (SELECT DISTINCT user_id, features FROM user_factors WHERE model = 'category') u ON u.user_id = o.user_id
JOIN category_factors v ON v.category_id = o.category_id) s GROUP BY user_id
