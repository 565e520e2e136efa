SELECT coalesce(user_id, 'not provided') AS user_id, coalesce(action, 'not provided') AS action,
       coalesce(action_type, 'not provided') AS action_type, coalesce(action_detail, 'not provided') AS action_detail,
       coalesce(device_type, 'not provided') AS device_type, secs_elapsed
FROM web_sessions
