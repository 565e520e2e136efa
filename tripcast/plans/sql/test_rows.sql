WITH stacked AS (SELECT id FROM train_users UNION ALL SELECT id FROM test_users)
SELECT id FROM stacked s WHERE NOT EXISTS (SELECT 1 FROM train_users r WHERE r.id = s.id)
