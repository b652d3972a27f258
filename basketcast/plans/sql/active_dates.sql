SELECT d AS event_date, CAST(row_number() OVER (ORDER BY d) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT CAST(ts AS DATE) AS d FROM behavior_log)
