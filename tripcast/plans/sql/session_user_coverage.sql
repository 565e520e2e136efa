WITH s AS (
  SELECT 'train' AS source, id, date_account_created, timestamp_first_active FROM train_users
  UNION ALL SELECT 'test', id, date_account_created, timestamp_first_active FROM test_users),
seen AS (SELECT DISTINCT user_id FROM web_sessions WHERE user_id IS NOT NULL),
y AS (SELECT source, id, CAST(year(coalesce(strptime(date_account_created, '%Y-%m-%d'),
                                   strptime(CAST(timestamp_first_active AS VARCHAR), '%Y%m%d%H%M%S'))) AS INTEGER) AS year
      FROM s)
SELECT source, year, count(*) AS accounts, count(seen.user_id) AS with_sessions,
       count(seen.user_id) / count(*) AS coverage
FROM y LEFT JOIN seen ON seen.user_id = y.id GROUP BY source, year
