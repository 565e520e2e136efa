WITH d AS (
  SELECT user_id, action, action_type, action_detail, device_type, secs_elapsed, count(*) AS copies
  FROM web_sessions WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT user_id, CAST(sum(copies) AS BIGINT) AS rows, count(DISTINCT action) AS distinct_actions,
       count(DISTINCT device_type) AS distinct_devices,
       CAST(coalesce(sum(secs_elapsed * copies), 0) AS DOUBLE) AS total_secs,
       CAST(coalesce(sum(copies) FILTER (WHERE secs_elapsed IS NULL), 0) AS BIGINT) AS null_secs,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows
FROM d GROUP BY user_id
