WITH a AS (SELECT u.user_id, v.category_id, list_dot_product(CAST(u.features AS DOUBLE[]), CAST(v.features AS DOUBLE[])) AS score
FROM (SELECT DISTINCT user_id, features FROM user_factors WHERE model = 'category') u
JOIN category_factors v ON TRUE
WHERE u.user_id IN (SELECT user_id FROM behavior_log)
  AND v.category_id IN (SELECT category_id FROM item_catalog)),
m AS (SELECT user_id, avg(score) AS mean_score FROM (SELECT o.user_id, o.category_id, list_dot_product(CAST(u.features AS DOUBLE[]), CAST(v.features AS DOUBLE[])) AS score
FROM (SELECT DISTINCT user_id, category_id FROM behavior_log) o
JOIN (SELECT DISTINCT user_id, features FROM user_factors WHERE model = 'category') u ON u.user_id = o.user_id
JOIN category_factors v ON v.category_id = o.category_id) s GROUP BY user_id),
k AS (
  SELECT a.user_id, a.category_id,
         a.score > 1.2 * coalesce(m.mean_score, 2.5) AS pass
  FROM a LEFT JOIN m USING (user_id)
),
r AS (
  SELECT user_id, category_id,
         row_number() OVER (PARTITION BY user_id ORDER BY category_id DESC) AS rn
  FROM k WHERE pass
)
SELECT u.user_id, coalesce(list(r.category_id ORDER BY r.category_id DESC) FILTER (WHERE r.category_id IS NOT NULL), []) AS categories
FROM (SELECT DISTINCT user_id FROM a) u LEFT JOIN r ON r.user_id = u.user_id AND r.rn <= 100
GROUP BY u.user_id
