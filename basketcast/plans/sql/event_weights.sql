SELECT user_id, item_id, behavior, category_id, ts,
       CAST((behavior * CASE WHEN CAST(ts AS DATE) <= DATE '2014-11-27' THEN 0.9025
                    WHEN CAST(ts AS DATE) <= DATE '2014-12-07' THEN 0.95
                    ELSE 1.0 END) ** 2 AS DOUBLE) AS weight
FROM behavior_log
