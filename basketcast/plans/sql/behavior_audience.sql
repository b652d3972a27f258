WITH ids AS (
  SELECT DISTINCT behavior, 'user' AS kind, user_id AS id FROM behavior_log
  UNION ALL
  SELECT DISTINCT behavior, 'item' AS kind, item_id AS id FROM behavior_log
)
SELECT behavior, kind, id, count(*) OVER (PARTITION BY behavior, kind) AS audience_size FROM ids
