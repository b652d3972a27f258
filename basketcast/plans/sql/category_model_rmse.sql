WITH r AS (SELECT user_id, category_id, sqrt(sum(CAST((behavior * CASE WHEN CAST(ts AS DATE) <= DATE '2014-11-27' THEN 0.9025
                    WHEN CAST(ts AS DATE) <= DATE '2014-12-07' THEN 0.95
                    ELSE 1.0 END) ** 2 AS DOUBLE))) AS rating FROM behavior_log GROUP BY user_id, category_id),
s AS (
  SELECT r.rating, list_dot_product(CAST(u.features AS DOUBLE[]), CAST(v.features AS DOUBLE[])) AS score
  FROM r JOIN (SELECT DISTINCT user_id, features FROM user_factors WHERE model = 'category') u ON u.user_id = r.user_id JOIN category_factors v ON v.category_id = r.category_id
)
SELECT count(*) AS n_pairs, sqrt(avg((rating - score) ** 2)) AS rmse, avg(rating) AS mean_rating FROM s
