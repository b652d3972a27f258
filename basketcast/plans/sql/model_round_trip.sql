SELECT 'user' AS side, user_id AS id, features FROM user_factors WHERE model = 'category'
UNION ALL
SELECT 'category' AS side, category_id AS id, features FROM category_factors
