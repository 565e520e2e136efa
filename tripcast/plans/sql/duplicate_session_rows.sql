SELECT user_id, action, action_type, action_detail, device_type, secs_elapsed, count(*) AS copies
FROM web_sessions GROUP BY ALL
