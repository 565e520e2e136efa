WITH accounts AS (
  SELECT id, date_account_created, timestamp_first_active FROM train_users
  UNION ALL
  SELECT id, date_account_created, timestamp_first_active FROM test_users t
  WHERE NOT EXISTS (SELECT 1 FROM train_users r WHERE r.id = t.id))
SELECT id,
       coalesce(strptime(date_account_created, '%Y-%m-%d'),
                strptime(CAST(timestamp_first_active AS VARCHAR), '%Y%m%d%H%M%S')) AS date_account_created,
       strptime(CAST(timestamp_first_active AS VARCHAR), '%Y%m%d%H%M%S') AS timestamp_first_active,
       date_account_created IS NULL AS created_filled
FROM accounts
