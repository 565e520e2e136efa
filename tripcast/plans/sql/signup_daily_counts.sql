WITH s AS (
  SELECT TRUE AS tr, date_account_created, timestamp_first_active FROM train_users
  UNION ALL SELECT FALSE, date_account_created, timestamp_first_active FROM test_users),
d AS (SELECT tr, CAST(coalesce(strptime(date_account_created, '%Y-%m-%d'),
                               strptime(CAST(timestamp_first_active AS VARCHAR), '%Y%m%d%H%M%S')) AS DATE) AS day FROM s)
SELECT day, count(*) FILTER (WHERE tr) AS train_accounts, count(*) FILTER (WHERE NOT tr) AS test_accounts
FROM d GROUP BY day
