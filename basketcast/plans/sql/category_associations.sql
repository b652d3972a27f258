WITH bought AS (SELECT DISTINCT user_id, category_id FROM behavior_log WHERE behavior = 4),
buyers AS (SELECT category_id, count(*) AS n FROM bought GROUP BY category_id),
common AS (
    SELECT a.category_id, b.category_id AS other_category_id, count(*) AS n_common
    FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.category_id <> b.category_id GROUP BY ALL
)
SELECT c.category_id, c.other_category_id, x.n AS n_buyers, c.n_common, c.n_common / x.n AS confidence,
    (c.n_common / x.n) / (y.n / (SELECT count(DISTINCT user_id) FROM bought)) AS lift
FROM common c JOIN buyers x ON x.category_id = c.category_id JOIN buyers y ON y.category_id = c.other_category_id
