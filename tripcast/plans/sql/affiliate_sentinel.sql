WITH accounts AS (
  SELECT id, first_affiliate_tracked FROM train_users
  UNION ALL
  SELECT id, first_affiliate_tracked FROM test_users t WHERE NOT EXISTS (SELECT 1 FROM train_users r WHERE r.id = t.id))
SELECT id, coalesce(first_affiliate_tracked, '-1') AS first_affiliate_tracked FROM accounts
