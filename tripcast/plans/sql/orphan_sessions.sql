SELECT user_id, count(*) AS rows FROM web_sessions s
WHERE user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM train_users t WHERE t.id = s.user_id)
  AND NOT EXISTS (SELECT 1 FROM test_users t WHERE t.id = s.user_id)
GROUP BY user_id
