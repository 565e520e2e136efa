WITH t AS (
  SELECT user_id, device_type, CAST(coalesce(sum(secs_elapsed), 0) AS DOUBLE) AS total_secs
  FROM web_sessions WHERE user_id IS NOT NULL AND device_type IS NOT NULL GROUP BY user_id, device_type)
SELECT user_id, device_type, total_secs, max(total_secs) OVER (PARTITION BY user_id) AS user_max_secs FROM t
