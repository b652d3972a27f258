WITH dates AS (SELECT day, row_number() OVER (ORDER BY day) - 1 AS idx, count(*) OVER () AS n
               FROM (SELECT DISTINCT CAST(ts AS DATE) AS day FROM behavior_log)),
starts AS (SELECT day AS window_start, lead(day) OVER (ORDER BY day) AS next_start FROM dates WHERE idx % 7 = 0 AND idx < n - 1),
rows_in AS (SELECT window_start, user_id, item_id, behavior, ts,
                   row_number() OVER (PARTITION BY window_start, user_id, item_id ORDER BY ts, behavior) AS place
            FROM behavior_log JOIN starts ON ts >= window_start WHERE ts <= TIMESTAMP '2014-12-19'),
totals AS (SELECT window_start, user_id,
       count(*) FILTER (WHERE behavior = 1) AS user_n_b1,
       count(*) FILTER (WHERE behavior = 2) AS user_n_b2,
       count(*) FILTER (WHERE behavior = 3) AS user_n_b3,
       count(*) FILTER (WHERE behavior = 4) AS user_n_b4
FROM rows_in GROUP BY window_start, user_id),
counts AS (SELECT window_start, user_id, item_id, count(*) AS n,
       count(*) FILTER (WHERE behavior = 1) AS n_b1,
       count(*) FILTER (WHERE behavior = 2) AS n_b2,
       count(*) FILTER (WHERE behavior = 3) AS n_b3,
       count(*) FILTER (WHERE behavior = 4) AS n_b4,
       count(DISTINCT ts) FILTER (WHERE behavior = 1) AS periods_b1,
       count(DISTINCT ts) FILTER (WHERE behavior = 2) AS periods_b2,
       count(DISTINCT ts) FILTER (WHERE behavior = 3) AS periods_b3,
       count(DISTINCT ts) FILTER (WHERE behavior = 4) AS periods_b4,
       CAST(coalesce(count(*) - min(place) FILTER (WHERE behavior = 4), 0) AS BIGINT) AS events_after_first_buy,
       CAST(min(ts) AS DATE) AS first_day, CAST(max(ts) AS DATE) AS last_day,
       CAST(min(ts) FILTER (WHERE behavior = 4) AS DATE) AS first_buy
FROM rows_in GROUP BY window_start, user_id, item_id),
features AS (SELECT c.*, ((200 * (n_b4) + (n)) // (2 * (n))) / 100.0 AS buy_rate, ((200 * (periods_b4) + (n)) // (2 * (n))) / 100.0 AS buy_period_rate,
       CAST(DATE '2014-12-18' - first_day AS INTEGER) AS days_since_first,
       CAST(DATE '2014-12-18' - first_buy AS INTEGER) AS days_since_first_buy,
       CAST(last_day - first_day AS INTEGER) AS span_days,
       CASE WHEN n_b1 > 0 THEN ((200 * (user_n_b1) + (n_b1)) // (2 * (n_b1))) / 100.0 END AS cross_b1,
       CASE WHEN n_b2 > 0 THEN ((200 * (user_n_b2) + (n_b2)) // (2 * (n_b2))) / 100.0 END AS cross_b2,
       CASE WHEN n_b3 > 0 THEN ((200 * (user_n_b3) + (n_b3)) // (2 * (n_b3))) / 100.0 END AS cross_b3,
       CASE WHEN n_b4 > 0 THEN ((200 * (user_n_b4) + (n_b4)) // (2 * (n_b4))) / 100.0 END AS cross_b4
FROM counts c JOIN totals USING (window_start, user_id))
SELECT next_start AS window_start, a.user_id, a.item_id,
       CAST(coalesce(b.n_b1, 0) - a.n_b1 AS BIGINT) AS d_n_b1,
       CAST(coalesce(b.n_b2, 0) - a.n_b2 AS BIGINT) AS d_n_b2,
       CAST(coalesce(b.n_b3, 0) - a.n_b3 AS BIGINT) AS d_n_b3,
       CAST(coalesce(b.n_b4, 0) - a.n_b4 AS BIGINT) AS d_n_b4,
       CAST(coalesce(b.periods_b1, 0) - a.periods_b1 AS BIGINT) AS d_periods_b1,
       CAST(coalesce(b.periods_b2, 0) - a.periods_b2 AS BIGINT) AS d_periods_b2,
       CAST(coalesce(b.periods_b3, 0) - a.periods_b3 AS BIGINT) AS d_periods_b3,
       CAST(coalesce(b.periods_b4, 0) - a.periods_b4 AS BIGINT) AS d_periods_b4,
       CAST(coalesce(b.events_after_first_buy, 0) - a.events_after_first_buy AS BIGINT) AS d_events_after_first_buy,
       b.buy_rate - a.buy_rate AS d_buy_rate,
       b.buy_period_rate - a.buy_period_rate AS d_buy_period_rate,
       b.days_since_first - a.days_since_first AS d_days_since_first,
       b.days_since_first_buy - a.days_since_first_buy AS d_days_since_first_buy,
       b.span_days - a.span_days AS d_span_days,
       b.cross_b1 - a.cross_b1 AS d_cross_b1,
       b.cross_b2 - a.cross_b2 AS d_cross_b2,
       b.cross_b3 - a.cross_b3 AS d_cross_b3,
       b.cross_b4 - a.cross_b4 AS d_cross_b4
FROM features a JOIN starts s ON s.window_start = a.window_start AND next_start IS NOT NULL
LEFT JOIN features b ON b.window_start = next_start AND b.user_id = a.user_id AND b.item_id = a.item_id
