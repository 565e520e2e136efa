WITH accounts AS (
  SELECT id, date_account_created, timestamp_first_active FROM train_users
  UNION ALL
  SELECT id, date_account_created, timestamp_first_active FROM test_users t
  WHERE NOT EXISTS (SELECT 1 FROM train_users r WHERE r.id = t.id)),
parsed AS (
  SELECT id,
         coalesce(strptime(date_account_created, '%Y-%m-%d'),
                  strptime(CAST(timestamp_first_active AS VARCHAR), '%Y%m%d%H%M%S')) AS c,
         strptime(CAST(timestamp_first_active AS VARCHAR), '%Y%m%d%H%M%S') AS a
  FROM accounts)
SELECT id,
       CAST(floor((epoch_us(c) - epoch_us(a)) / 86400000000) AS BIGINT) AS created_less_active,
       CAST(floor((epoch_us(a) - epoch_us(c)) / 86400000000) AS BIGINT) AS days_first_activity_after_creation
FROM parsed
