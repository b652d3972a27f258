WITH missing AS (
    SELECT DISTINCT item_id FROM (
        SELECT user_id, item_id FROM behavior_log
        WHERE behavior IN (3, 4) AND ts >= TIMESTAMP '2014-11-18 00:00:00' AND ts <= TIMESTAMP '2014-12-19 00:00:00'
        GROUP BY user_id, item_id HAVING max(behavior) = 3
    ) WHERE item_id NOT IN (SELECT item_id FROM item_catalog)
),
vectors AS (
    SELECT DISTINCT item_id, CAST(features AS DOUBLE[]) AS v FROM item_factors
    WHERE list_dot_product(CAST(features AS DOUBLE[]), CAST(features AS DOUBLE[])) > 0
),
candidates AS (
    SELECT DISTINCT m.item_id, c.item_id AS substitute_id
    FROM missing m JOIN behavior_log l ON l.item_id = m.item_id JOIN item_catalog c ON c.category_id = l.category_id
),
scored AS (
    SELECT c.item_id, c.substitute_id, round(list_cosine_similarity(a.v, b.v), 6) AS similarity
    FROM candidates c JOIN vectors a ON a.item_id = c.item_id JOIN vectors b ON b.item_id = c.substitute_id
)
SELECT item_id, substitute_id,
    CAST(row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, substitute_id) AS INTEGER) AS rank, similarity
FROM scored QUALIFY rank <= 10
