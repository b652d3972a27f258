WITH c AS (SELECT user_id, item_id,
       count(*) FILTER (WHERE behavior = 1) AS n_b1,
       count(*) FILTER (WHERE behavior = 2) AS n_b2,
       count(*) FILTER (WHERE behavior = 3) AS n_b3,
       count(*) FILTER (WHERE behavior = 4) AS n_b4
FROM behavior_log GROUP BY user_id, item_id),
per AS (SELECT user_id, item_id,
       count(DISTINCT ts) FILTER (WHERE behavior = 1) AS periods_b1,
       count(DISTINCT ts) FILTER (WHERE behavior = 2) AS periods_b2,
       count(DISTINCT ts) FILTER (WHERE behavior = 3) AS periods_b3,
       count(DISTINCT ts) FILTER (WHERE behavior = 4) AS periods_b4
FROM behavior_log GROUP BY user_id, item_id),
a AS (SELECT user_id, item_id,
       CAST(coalesce(count(*) - min(rn) FILTER (WHERE behavior = 4), 0) AS BIGINT) AS events_after_first_buy
FROM (SELECT user_id, item_id, behavior,
             row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts, behavior) AS rn
      FROM behavior_log) r
GROUP BY user_id, item_id),
cv AS (SELECT user_id, item_id,
       ((200 * (count(*) FILTER (WHERE behavior = 4)) + (count(*))) // (2 * (count(*)))) / 100.0 AS buy_rate,
       ((200 * (count(DISTINCT ts) FILTER (WHERE behavior = 4)) + (count(*))) // (2 * (count(*)))) / 100.0 AS buy_period_rate
FROM behavior_log GROUP BY user_id, item_id),
f AS (SELECT user_id, item_id,
       count(*) FILTER (WHERE behavior = 1) > 0 AS has_b1,
       count(*) FILTER (WHERE behavior = 2) > 0 AS has_b2,
       count(*) FILTER (WHERE behavior = 3) > 0 AS has_b3,
       count(*) FILTER (WHERE behavior = 4) > 0 AS has_b4,
       count(*) FILTER (WHERE behavior = 4) >= 2 AS repeat_buy
FROM behavior_log GROUP BY user_id, item_id),
r AS (SELECT user_id, item_id,
       CAST(date_diff('day', CAST(min(ts) AS DATE), DATE '2014-12-18') AS INTEGER) AS days_since_first,
       CAST(date_diff('day', CAST(max(ts) AS DATE), DATE '2014-12-18') AS INTEGER) AS days_since_last,
       CAST(coalesce(date_diff('day', CAST(min(ts) FILTER (WHERE behavior = 4) AS DATE), DATE '2014-12-18'), 0) AS INTEGER) AS days_since_first_buy,
       CAST(date_diff('day', CAST(min(ts) AS DATE), CAST(max(ts) AS DATE)) AS INTEGER) AS span_days
FROM behavior_log GROUP BY user_id, item_id),
x AS (SELECT p.user_id, p.item_id,
       CASE WHEN (p.n_b1) > 0 THEN ((200 * (u.user_n_b1) + (p.n_b1)) // (2 * (p.n_b1))) / 100.0 ELSE -1.0 END AS cross_b1,
       CASE WHEN (p.n_b2) > 0 THEN ((200 * (u.user_n_b2) + (p.n_b2)) // (2 * (p.n_b2))) / 100.0 ELSE -1.0 END AS cross_b2,
       CASE WHEN (p.n_b3) > 0 THEN ((200 * (u.user_n_b3) + (p.n_b3)) // (2 * (p.n_b3))) / 100.0 ELSE -1.0 END AS cross_b3,
       CASE WHEN (p.n_b4) > 0 THEN ((200 * (u.user_n_b4) + (p.n_b4)) // (2 * (p.n_b4))) / 100.0 ELSE -1.0 END AS cross_b4
FROM (SELECT user_id, item_id,
       count(*) FILTER (WHERE behavior = 1) AS n_b1,
       count(*) FILTER (WHERE behavior = 2) AS n_b2,
       count(*) FILTER (WHERE behavior = 3) AS n_b3,
       count(*) FILTER (WHERE behavior = 4) AS n_b4
FROM behavior_log GROUP BY user_id, item_id) p
JOIN (SELECT user_id,
       count(*) FILTER (WHERE behavior = 1) AS user_n_b1,
       count(*) FILTER (WHERE behavior = 2) AS user_n_b2,
       count(*) FILTER (WHERE behavior = 3) AS user_n_b3,
       count(*) FILTER (WHERE behavior = 4) AS user_n_b4
FROM behavior_log GROUP BY user_id) u USING (user_id))
SELECT c.user_id, c.item_id, n_b1, n_b2, n_b3, n_b4, periods_b1, periods_b2, periods_b3, periods_b4,
       events_after_first_buy, buy_rate, buy_period_rate, has_b1, has_b2, has_b3, has_b4, repeat_buy,
       days_since_first, days_since_last, days_since_first_buy, span_days, cross_b1, cross_b2, cross_b3, cross_b4
FROM c JOIN per USING (user_id, item_id) JOIN a USING (user_id, item_id) JOIN cv USING (user_id, item_id)
JOIN f USING (user_id, item_id) JOIN r USING (user_id, item_id) JOIN x USING (user_id, item_id)
