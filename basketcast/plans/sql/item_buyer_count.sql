SELECT item_id,
       CAST(CASE WHEN count(DISTINCT user_id) FILTER (WHERE behavior = 4) >= 2
                 THEN count(DISTINCT user_id) FILTER (WHERE behavior = 4) ELSE -1 END AS BIGINT) AS buyer_count
FROM behavior_log GROUP BY item_id
