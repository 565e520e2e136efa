SELECT coalesce(user_id, 'not provided') AS user_id,
       'action_type_' || lower(translate(coalesce(action_type, 'not provided'), ' /()-', '__')) AS feature,
       count(*) AS count
FROM web_sessions GROUP BY ALL
