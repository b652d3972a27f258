WITH events AS (
    SELECT DISTINCT user_id, item_id, behavior, CAST(ts AS DATE) AS d FROM behavior_log
    WHERE behavior IN (3, 4) AND ts >= TIMESTAMP '2014-11-18 00:00:00' AND ts < TIMESTAMP '2014-12-19 00:00:00'
),
days AS (SELECT CAST(DATE '2014-11-19' + CAST(i AS INTEGER) AS DATE) AS d FROM range(31) AS t(i)),
open AS (
    SELECT e.user_id, e.item_id, days.d, date_diff('day', max(e.d) FILTER (e.behavior = 3), days.d) AS age
    FROM events e JOIN days ON e.d < days.d
    GROUP BY e.user_id, e.item_id, days.d HAVING bool_or(e.behavior = 3) AND NOT bool_or(e.behavior = 4)
),
history AS (
    SELECT o.age, count(*) AS n_open, count(b.d) AS n_bought
    FROM open o LEFT JOIN events b ON b.behavior = 4 AND b.user_id = o.user_id AND b.item_id = o.item_id AND b.d = o.d
    WHERE o.d < DATE '2014-12-19' GROUP BY o.age
)
SELECT o.user_id, o.item_id, CAST(o.age AS INTEGER) AS days_since_cart, coalesce(h.n_open, 0) AS n_open,
    coalesce(h.n_bought, 0) AS n_bought, h.n_bought / nullif(h.n_open, 0) AS chance
FROM open o LEFT JOIN history h USING (age)
WHERE o.d = DATE '2014-12-19' AND o.item_id IN (SELECT item_id FROM item_catalog)
