WITH accounts AS (
  SELECT id, age FROM train_users
  UNION ALL
  SELECT id, age FROM test_users t WHERE NOT EXISTS (SELECT 1 FROM train_users r WHERE r.id = t.id))
SELECT id, CASE WHEN age > 15 AND age < 90 AND NOT isnan(age) THEN age ELSE -1.0 END AS age FROM accounts
