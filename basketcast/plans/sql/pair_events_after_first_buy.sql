SELECT user_id, item_id,
       CAST(coalesce(count(*) - min(rn) FILTER (WHERE behavior = 4), 0) AS BIGINT) AS events_after_first_buy
FROM (SELECT user_id, item_id, behavior,
             row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts, behavior) AS rn
      FROM behavior_log) r
GROUP BY user_id, item_id
