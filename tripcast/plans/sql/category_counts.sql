WITH s AS (
  SELECT coalesce(user_id, 'not provided') AS user_id, coalesce(action, 'not provided') AS action,
         coalesce(action_type, 'not provided') AS action_type, coalesce(action_detail, 'not provided') AS action_detail
  FROM web_sessions),
l AS (
  SELECT user_id, 'action' AS "column", action AS value FROM s
  UNION ALL SELECT user_id, 'action_type', action_type FROM s
  UNION ALL SELECT user_id, 'action_detail', action_detail FROM s)
SELECT user_id, "column", value, count(*) AS rows FROM l GROUP BY user_id, "column", value
