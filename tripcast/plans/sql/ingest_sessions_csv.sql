SELECT user_id, action, action_type, action_detail, device_type, secs_elapsed FROM web_sessions
