WITH days AS (SELECT DISTINCT user_id, item_id, CAST(ts AS DATE) AS day FROM behavior_log),
numbered AS (
    SELECT *, CAST(ts AS DATE) AS d, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts, behavior) AS rn FROM behavior_log
),
known AS (
    SELECT k.day, k.user_id, k.item_id, count(*) AS n,
        count(*) FILTER (WHERE behavior = 1) AS n_b1, count(*) FILTER (WHERE behavior = 2) AS n_b2,
        count(*) FILTER (WHERE behavior = 3) AS n_b3, count(*) FILTER (WHERE behavior = 4) AS n_b4,
        count(DISTINCT ts) FILTER (WHERE behavior = 1) AS periods_b1, count(DISTINCT ts) FILTER (WHERE behavior = 2) AS periods_b2,
        count(DISTINCT ts) FILTER (WHERE behavior = 3) AS periods_b3, count(DISTINCT ts) FILTER (WHERE behavior = 4) AS periods_b4,
        coalesce(count(*) - min(rn) FILTER (WHERE behavior = 4), 0) AS events_after_first_buy,
        CAST(date_diff('day', min(d), k.day) AS INTEGER) AS days_since_first,
        CAST(coalesce(date_diff('day', min(d) FILTER (WHERE behavior = 4), k.day), 0) AS INTEGER) AS days_since_first_buy
    FROM days k JOIN numbered e ON e.user_id = k.user_id AND e.item_id = k.item_id AND e.d <= k.day
    GROUP BY k.day, k.user_id, k.item_id
),
totals AS (
    SELECT k.user_id, k.day,
        sum(n) FILTER (WHERE behavior = 1) AS u1, sum(n) FILTER (WHERE behavior = 2) AS u2,
        sum(n) FILTER (WHERE behavior = 3) AS u3, sum(n) FILTER (WHERE behavior = 4) AS u4
    FROM (SELECT DISTINCT user_id, day FROM days) k
    JOIN (SELECT user_id, behavior, CAST(ts AS DATE) AS d, count(*) AS n FROM behavior_log GROUP BY ALL) e
        ON e.user_id = k.user_id AND e.d <= k.day GROUP BY k.user_id, k.day
)
SELECT k.day, k.user_id, k.item_id, n_b1, n_b2, n_b3, n_b4, periods_b1, periods_b2, periods_b3, periods_b4, events_after_first_buy,
    (200 * n_b4 + n) // (2 * n) / 100.0 AS buy_rate, (200 * periods_b4 + n) // (2 * n) / 100.0 AS buy_period_rate,
    n_b1 > 0 AS has_b1, n_b2 > 0 AS has_b2, n_b3 > 0 AS has_b3, n_b4 > 0 AS has_b4, n_b4 >= 2 AS repeat_buy,
    days_since_first, days_since_first_buy,
    CASE WHEN n_b1 > 0 THEN (200 * u1 + n_b1) // (2 * n_b1) / 100.0 ELSE -1.0 END AS cross_b1,
    CASE WHEN n_b2 > 0 THEN (200 * u2 + n_b2) // (2 * n_b2) / 100.0 ELSE -1.0 END AS cross_b2,
    CASE WHEN n_b3 > 0 THEN (200 * u3 + n_b3) // (2 * n_b3) / 100.0 ELSE -1.0 END AS cross_b3,
    CASE WHEN n_b4 > 0 THEN (200 * u4 + n_b4) // (2 * n_b4) / 100.0 ELSE -1.0 END AS cross_b4,
    CASE WHEN k.day < (SELECT CAST(max(ts) AS DATE) FROM behavior_log) THEN EXISTS (
        SELECT 1 FROM behavior_log b WHERE b.behavior = 4 AND b.user_id = k.user_id AND b.item_id = k.item_id AND CAST(b.ts AS DATE) = k.day + 1
    ) END AS bought_next_day
FROM known k JOIN totals t ON t.user_id = k.user_id AND t.day = k.day
